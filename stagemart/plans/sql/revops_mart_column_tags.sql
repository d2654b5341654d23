select * from (values
    ('opportunities', 'amount', 'PII_FINANCIAL', 'amount'),
    ('revops_pipeline', 'amount', 'PII_FINANCIAL', 'amount'),
    ('revops_pipeline', 'weighted_amount', 'PII_FINANCIAL', 'amount'),
    ('tag_demo', 'revenue_amount', 'PII_FINANCIAL', 'arr')
) as t(table_name, column_name, tag, tag_value)
