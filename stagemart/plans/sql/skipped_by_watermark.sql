with wa as (select coalesce(max(_fivetran_synced), timestamp '1900-01-01') as w from account_staged_prev),
wo as (select coalesce(max(_fivetran_synced), timestamp '1900-01-01') as w from opportunity_staged_prev)
select 'accounts' as table_name, a.account_id as record_id, a._fivetran_synced, wa.w as watermark
from crm_account a, wa
where a._fivetran_synced <= wa.w and not exists (select 1 from account_staged_prev p where p.account_id = a.account_id)
union all
select 'opportunities', o.opportunity_id, o._fivetran_synced, wo.w
from crm_opportunity o, wo
where o.is_deleted = false and o._fivetran_synced <= wo.w
  and not exists (select 1 from opportunity_staged_prev p where p.opportunity_id = o.opportunity_id)
