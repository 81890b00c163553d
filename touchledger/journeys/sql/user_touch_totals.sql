select uid, touchpoints, clicks as total_clicks, converted, attributed, spend as total_cost
from (${user_totals})
