with a as (
    select account_id, max(account_name) as account_name,
           cast(coalesce(sum(weighted_amount), 0) as decimal(38, 2)) as open_weighted,
           count(*) as open_opportunities
    from revops_mart m
    where account_id is not null and pipeline_stage_bucket <> 'Closed'
    group by account_id
)
select * from (
    select row_number() over (order by open_weighted desc, account_id) as rank,
           account_id, account_name, open_weighted, open_opportunities
    from a
) where rank <= 20
