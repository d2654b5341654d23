with w as (select coalesce(max(_fivetran_synced), timestamp '1900-01-01') as wm from account_staged_prev),
d as (
    select account_id, upper(trim(industry, ' ')) as industry, upper(trim(customer_tier, ' ')) as customer_tier
    from crm_account, w where _fivetran_synced > w.wm
)
select d.account_id, p.customer_tier as old_tier, d.customer_tier as new_tier, p.industry as old_industry, d.industry as new_industry
from d join account_staged_prev p on p.account_id = d.account_id
where p.customer_tier is distinct from d.customer_tier or p.industry is distinct from d.industry
