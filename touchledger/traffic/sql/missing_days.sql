with silver as (${silver_clean_impressions})
select unnest(range(max(day_number)))::int as day_num from silver
except
select day_number from silver
