with wa as (select coalesce(max(_fivetran_synced), timestamp '1900-01-01') as w from account_staged_prev),
wo as (select coalesce(max(_fivetran_synced), timestamp '1900-01-01') as w from opportunity_staged_prev),
wp as (select coalesce(max(_loaded_at), timestamp '1900-01-01') as w from page_view_staged_prev)
select 'accounts' as table_name, wa.w as watermark, (select count(*) from crm_account where _fivetran_synced > wa.w) as pending_rows from wa
union all
select 'opportunities', wo.w, (select count(*) from crm_opportunity where _fivetran_synced > wo.w) from wo
union all
select 'page_views', wp.w, (select count(*) from page_view_raw where _loaded_at > wp.w) from wp
