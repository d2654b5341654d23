select i.opportunity_id,
       case when r.opportunity_id is null then 'not_in_source'
            when r.is_deleted is null then 'delete_flag_null'
            else 'soft_deleted' end as reason,
       i.stage_name, i._fivetran_synced
from @stage_opportunities_incremental@ i
left join crm_opportunity r on r.opportunity_id = i.opportunity_id
where r.opportunity_id is null or r.is_deleted is null or r.is_deleted
