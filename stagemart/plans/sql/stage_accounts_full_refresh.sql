select account_id, account_name, upper(trim(industry, ' ')) as industry, billing_state,
       upper(trim(customer_tier, ' ')) as customer_tier, created_date, _fivetran_synced
from crm_account
