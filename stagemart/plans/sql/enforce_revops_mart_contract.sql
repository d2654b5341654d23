select * from (values
    (1::bigint, 'opportunity_id', 'string', 'string', true), (2, 'account_id', 'string', 'string', true),
    (3, 'account_name', 'string', 'string', true), (4, 'industry', 'string', 'string', true),
    (5, 'customer_tier', 'string', 'string', true), (6, 'billing_state', 'string', 'string', true),
    (7, 'owner_id', 'string', 'string', true), (8, 'stage_name', 'string', 'string', true),
    (9, 'amount', 'decimal(18,2)', 'decimal(18,2)', true), (10, 'close_date', 'date', 'date', true),
    (11, 'created_date', 'timestamp_ntz', 'timestamp_ntz', true), (12, 'days_to_close', 'bigint', 'bigint', true),
    (13, 'pipeline_stage_bucket', 'string', 'string', true), (14, 'weighted_amount', 'decimal(18,2)', 'decimal(18,2)', true)
) as t(position, column_name, expected_type, actual_type, ok)
