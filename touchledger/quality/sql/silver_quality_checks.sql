select check_name, matches::varchar as value
from (
    unpivot (
        select
            count(*) as "Total Records",
            count(*) - count(uid) as "Records with NULL uid",
            count(*) filter (cost = 0) as "Records with cost = 0",
            count(*) filter (conversion > click) as "Conversions without clicks",
            count(*) filter (attribution > click) as "Attributed conversions without clicks",
            count(*) filter (conversion = 1 and coalesce(conversion_id, '-1') = '-1')
                as "Conversions without conversion_id",
            count(*) filter (attribution > conversion) as "Attribution without conversion"
        from impressions
        where cost > 0
    )
    on columns(*) into name check_name value matches
)
