with w as (select coalesce(max(_fivetran_synced), timestamp '1900-01-01') as wm from account_staged_prev),
d as (
    select account_id, account_name, upper(trim(industry, ' ')) as industry, billing_state,
           upper(trim(customer_tier, ' ')) as customer_tier, created_date, _fivetran_synced
    from crm_account, w where _fivetran_synced > w.wm
)
select p.* from account_staged_prev p where not exists (select 1 from d where d.account_id = p.account_id)
union all
select * from d
