with paths as (
    select
        bool_or(attribution = 1) as credited,
        arg_min(click, place) = 1 as first_touch,
        arg_max(click, place) = 1 as last_touch,
        avg(click) >= 0.5 as linear,
        2 * count(distinct [campaign]) filter (click = 1) >= count(distinct [campaign]) as shapley
    from (${path_touches})
    group by conversion_id
),
predictions as (
    unpivot paths on first_touch, last_touch, linear, shapley into name model value predicted
)
select
    model,
    count(*) filter (predicted and credited) as true_positives,
    count(*) filter (predicted and not credited) as false_positives,
    count(*) filter (not predicted and credited) as false_negatives,
    count(*) filter (not predicted and not credited) as true_negatives,
    avg(credited::int) filter (predicted) as precision_score,
    avg(predicted::int) filter (credited) as recall_score,
    2 * true_positives / nullif(sum(predicted::int + credited::int), 0) as f1_score,
    avg((predicted = credited)::int) as agreement
from (select unnest(['first_touch', 'last_touch', 'linear', 'shapley']) as model)
left join predictions using (model)
group by model
