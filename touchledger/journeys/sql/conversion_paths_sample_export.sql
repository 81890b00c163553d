select * from (${conversion_paths}) order by conversion_id limit 10000
