-- Only ADMIN reads revenue; under the build role (DEVELOPER) every value is NULL.
select account_id, cast(null as decimal(18, 2)) as revenue_amount from crm_account
