select
    count(*) filter (conversion) as total_conversions,
    count(*) filter (attribution) as attributed_conversions,
    100 * attributed_conversions / nullif(total_conversions, 0) as overall_attribution_rate,
    count(*) filter (conversion and click) as conversions_with_click,
    count(*) filter (attribution and click) as attributed_with_click,
    total_conversions - conversions_with_click as conversions_without_click,
    attributed_conversions - attributed_with_click as attributed_without_click,
    100 * conversions_without_click / nullif(total_conversions, 0) as clickless_conversion_pct,
    (clickless_conversion_pct > 5) is true as investigate
from (${silver_clean_impressions})
