-- Row counts per export feed, property and day.
select 'daily' as feed, property_id, strptime(event_date, '%Y%m%d')::date as event_date, count(*) as row_count
from event_log group by all
union all
select 'intraday' as feed, property_id, strptime(event_date, '%Y%m%d')::date as event_date, count(*) as row_count
from intraday_log group by all
