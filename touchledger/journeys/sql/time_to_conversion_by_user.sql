select uid, wait as seconds, wait / 3600 as hours, wait / 86400 as days
from (${user_totals})
where wait is not null
