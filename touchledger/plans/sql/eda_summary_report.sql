with sections (section, record) as (
    select 'dataset_overview', to_json(one) from (${dataset_overview}) as one
    union all
    select 'cpo_stats', to_json(one) from (${cpo_stats}) as one
    union all
    select 'campaign_performance', to_json(one) from (${campaign_performance}) as one
    union all
    select 'attribution_baseline', to_json(one) from (${attribution_summary}) as one
    union all
    select 'user_journey_stats', to_json(one)
    from (${journey_length_stats}) as one
    where status = 'All'
    union all
    select 'time_to_conversion_median_hours' as name, json_object(name, median_hours)
    from (${time_to_conversion_stats})
    union all
    select 'predicted_vs_actual_cpo_gap_pct' as name, json_object(name, gap_pct)
    from (${cpa_vs_cpo_gap})
)
select
    section,
    coalesce((record ->> 'campaign_rank')::int, 0) as campaign_rank,
    record ->> 'campaign' as campaign,
    metric,
    (record ->> metric)::double as metric_value
from (select *, unnest(json_keys(record)) as metric from sections)
where metric not in (
    'campaign', 'campaign_rank', 'status', 'clickless_conversion_pct', 'investigate'
)
