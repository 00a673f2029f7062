SELECT * FROM (VALUES
    ('train.csv',
        ['store', 'dept', 'week_date', 'weekly_sales', 'is_holiday'],
        ['bigint', 'bigint', 'date', 'double', 'boolean']),
    ('features.csv',
        ['store', 'week_date', 'temperature', 'fuel_price', 'markdown1', 'markdown2', 'markdown3', 'markdown4',
            'markdown5', 'cpi', 'unemployment', 'is_holiday'],
        ['bigint', 'date', 'double', 'double', 'double', 'double', 'double', 'double',
            'double', 'double', 'double', 'boolean']),
    ('stores.csv', ['store', 'store_type', 'store_size'], ['bigint', 'string', 'int']),
    ('test.csv', ['store', 'dept', 'week_date', 'is_holiday'], ['bigint', 'bigint', 'date', 'boolean'])
) AS declared (file_name, column_names, column_types)
