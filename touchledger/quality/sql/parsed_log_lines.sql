-- The well-formed lines of all log files as typed log columns, after their place of origin.
select
    line_id, delivery, file_path,
    f[1]::bigint as timestamp, f[2] as uid, f[3] as campaign, f[4]::int as conversion,
    f[5]::bigint as conversion_timestamp, f[6] as conversion_id, f[7]::int as attribution,
    f[8]::int as click, f[9]::bigint as click_pos, f[10]::bigint as click_nb,
    f[11]::double as cost, f[12]::double as cpo, f[13]::bigint as time_since_last_click,
    f[14] as cat1, f[15] as cat2, f[16] as cat3, f[17] as cat4, f[18] as cat5,
    f[19] as cat6, f[20] as cat7, f[21] as cat8, f[22] as cat9
from (
    select *, [nullif(field, '') for field in fields] as f
    from (${checked_log_lines})
    where field_count = 22 and bad_field is null
)
