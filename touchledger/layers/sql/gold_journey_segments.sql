-- The journeys that result when every thousand touches of a user count as a user of their own.
-- Only the time gaps look back into the segment before.
with numbered as (
    select
        *,
        (row_number() over journey - 1) // 1000 + 1 as segment_no,
        coalesce(timestamp - lag(timestamp) over journey, 0) as gap
    from main.impressions
    where cost > 0
    window journey as (partition by uid order by timestamp, impression_id)
),
continued_gaps as (
    select
        {'owner': uid, 'segment_no': segment_no} as segment,
        string_agg(gap, '|' order by timestamp, impression_id) as gaps
    from numbered
    where uid is not null
    group by all
),
impressions as (
    select * exclude (segment_no, gap) replace ({'owner': uid, 'segment_no': segment_no} as uid)
    from numbered
)
select
    segments.uid.owner as uid,
    segments.uid.segment_no,
    segments.* exclude (uid) replace (gaps as time_gaps_seconds)
from (${gold_user_journeys}) as segments
left join continued_gaps on segments.uid = continued_gaps.segment
