-- The five regions of Brazil with the codes of their states.
SELECT region, unnest(states) AS state
FROM (VALUES
    ('North', ['AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO']),
    ('Northeast', ['AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE']),
    ('Center-West', ['DF', 'GO', 'MT', 'MS']),
    ('Southeast', ['ES', 'MG', 'RJ', 'SP']),
    ('South', ['PR', 'RS', 'SC'])
) AS regions(region, states)
