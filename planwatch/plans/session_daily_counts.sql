-- Exact distinct (device, session) pairs per property, day and platform in the look-back.
with bounds as (
  select max(d) as as_of from (
    select max(strptime(event_date, '%Y%m%d')::date) as d from event_log
    union all select max(strptime(event_date, '%Y%m%d')::date) from intraday_log)
), log as (
  select e.property_id, e.event_date, e.platform, e.user_pseudo_id, e.event_params from event_log e, bounds b
  where strptime(e.event_date, '%Y%m%d')::date between b.as_of - 28 and b.as_of - 1
  union all
  select i.property_id, i.event_date, i.platform, i.user_pseudo_id, i.event_params from intraday_log i, bounds b
  where strptime(i.event_date, '%Y%m%d')::date = b.as_of
  union all
  select i.property_id, i.event_date, i.platform, i.user_pseudo_id, i.event_params from intraday_log i, bounds b
  where strptime(i.event_date, '%Y%m%d')::date = b.as_of - 1
    and i.property_id not in (select e.property_id from event_log e, bounds b2
                              where strptime(e.event_date, '%Y%m%d')::date = b2.as_of - 1)
), keyed as (
  select property_id, strptime(event_date, '%Y%m%d')::date as event_date, platform, user_pseudo_id,
         (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value as sid
  from log
)
select property_id, event_date, platform, count(distinct (user_pseudo_id, sid)) as session_count
from keyed
where user_pseudo_id is not null and sid is not null and platform is not null and platform <> ''
group by all
