with impressions as (select line_id as impression_id, * from (${parsed_log_lines}))
select * from (${silver_clean_impressions})
