-- Under the build role (DEVELOPER) the financial mask leaves amount and weighted_amount visible.
select * from revops_mart x
