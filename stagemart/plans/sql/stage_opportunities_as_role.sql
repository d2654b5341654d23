-- Under the build role (DEVELOPER) the financial mask leaves amount visible.
select * from @stage_opportunities_full_refresh@ x
