"""Run a corpus job from the command line: `python -m aislerank.llm JOB --data-dir ...`."""

from aislerank.__main__ import main
from aislerank.llm import (
    filtering,
    hard_negatives,
    near_duplicates,
    overlap,
    privacy,
    sequences,
    similarity_join,
    subwords,
    toxicity,
    whitening,
)

JOB_MODULES = [
    filtering,
    toxicity,
    near_duplicates,
    similarity_join,
    overlap,
    privacy,
    subwords,
    sequences,
    whitening,
    hard_negatives,
]

if __name__ == "__main__":
    main(modules=JOB_MODULES)
