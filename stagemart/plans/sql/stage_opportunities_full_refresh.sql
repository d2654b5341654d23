select opportunity_id, account_id, owner_id, upper(trim(stage_name, ' ')) as stage_name,
       cast(amount as decimal(18, 2)) as amount, close_date, created_date, last_modified_date, _fivetran_synced
from crm_opportunity
where not is_deleted
