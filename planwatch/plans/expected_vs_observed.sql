-- Observed daily parameter rows lined up with expectations; unseen expectations dated as_of.
with bounds as (
  select max(d) as as_of from (
    select max(strptime(event_date, '%Y%m%d')::date) as d from event_log
    union all select max(strptime(event_date, '%Y%m%d')::date) from intraday_log)
), log as (
  select e.* replace (strptime(e.event_date, '%Y%m%d')::date as event_date) from event_log e, bounds b
  where strptime(e.event_date, '%Y%m%d')::date between b.as_of - 28 and b.as_of - 1
  union all
  select i.* replace (strptime(i.event_date, '%Y%m%d')::date as event_date) from intraday_log i, bounds b
  where strptime(i.event_date, '%Y%m%d')::date = b.as_of
  union all
  select i.* replace (strptime(i.event_date, '%Y%m%d')::date as event_date) from intraday_log i, bounds b
  where strptime(i.event_date, '%Y%m%d')::date = b.as_of - 1
    and i.property_id not in (select e.property_id from event_log e, bounds b2
                              where strptime(e.event_date, '%Y%m%d')::date = b2.as_of - 1)
), excluded as (
  select property_id, regexp_replace(n, '^\s+|\s+$', '', 'g') as event_name
  from audit_settings, unnest(string_split(coalesce(events_exclusion, ''), ',')) as t(n)
), kept as (
  select * from log l
  where event_name is not null
    and not exists (select 1 from excluded x where x.property_id = l.property_id and x.event_name = l.event_name)
), pex as (
  select property_id, regexp_replace(split_part(entry, '|', 1), '^\s+|\s+$', '', 'g') as name,
         upper(regexp_replace(split_part(entry, '|', 2), '^\s+|\s+$', '', 'g')) as scope
  from (select property_id, regexp_replace(e, '^\s+|\s+$', '', 'g') as entry
        from audit_settings, unnest(string_split(coalesce(parameters_exclusion, ''), ',')) as t(e))
  where entry <> ''
), rows as (
  select row_number() over () as rid, * from kept
), ev as (
  select rid, unnest(event_params).key as name, 'EVENT' as scope from rows
), us as (
  select rid, unnest(user_properties).key as name, 'USER' as scope from rows
), it as (
  select rid, unnest(items) as item from rows
), itp as (
  select rid, unnest(item.item_params) as p from it
), custom as (
  select distinct rid, p.key as name, 'ITEM' as scope from itp
  where p.key is not null
    and regexp_replace(coalesce(p.value.string_value, p.value.int_value::varchar, p.value.float_value::varchar),
                       '^\s+|\s+$', '', 'g') not in ('', '(not set)')
), std as (
  select distinct it.rid, s.f as name, 'ITEM' as scope
  from it join rows r on r.rid = it.rid, unnest([{'f': 'item_id', 'v': item.item_id::varchar}, {'f': 'item_name', 'v': item.item_name::varchar}, {'f': 'item_brand', 'v': item.item_brand::varchar}, {'f': 'item_variant', 'v': item.item_variant::varchar}, {'f': 'item_category', 'v': item.item_category::varchar}, {'f': 'item_category2', 'v': item.item_category2::varchar}, {'f': 'item_category3', 'v': item.item_category3::varchar}, {'f': 'item_category4', 'v': item.item_category4::varchar}, {'f': 'item_category5', 'v': item.item_category5::varchar}, {'f': 'price', 'v': item.price::varchar}, {'f': 'quantity', 'v': item.quantity::varchar}, {'f': 'coupon', 'v': item.coupon::varchar}, {'f': 'affiliation', 'v': item.affiliation::varchar}, {'f': 'location_id', 'v': item.location_id::varchar}, {'f': 'item_list_id', 'v': item.item_list_id::varchar}, {'f': 'item_list_name', 'v': item.item_list_name::varchar}, {'f': 'item_list_index', 'v': item.item_list_index::varchar}, {'f': 'promotion_id', 'v': item.promotion_id::varchar}, {'f': 'promotion_name', 'v': item.promotion_name::varchar}, {'f': 'creative_name', 'v': item.creative_name::varchar}, {'f': 'creative_slot', 'v': item.creative_slot::varchar}]) as t(s)
  where r.event_name in ('add_payment_info', 'add_shipping_info', 'add_to_cart', 'add_to_wishlist', 'begin_checkout', 'purchase', 'refund', 'remove_from_cart', 'select_item', 'select_promotion', 'view_cart', 'view_item', 'view_item_list', 'view_promotion')
    and s.v is not null and regexp_replace(s.v, '^\s+|\s+$', '', 'g') not in ('', '(not set)')
), occ as (
  select o.rid, o.name, o.scope from (select * from ev union all select * from us union all select * from custom) o
  join rows r on r.rid = o.rid
  where o.name is not null
    and not exists (select 1 from pex x where x.property_id = r.property_id and x.name = o.name
                    and (x.scope = '' or x.scope = o.scope))
  union all
  select rid, name, scope from std
), pdc as (
select r.property_id, r.event_date, r.event_name, o.name as parameter_name, o.scope as parameter_scope,
       count(*) as count_total,
       count(*) filter (where r.platform = 'WEB') as count_web,
       count(*) filter (where r.platform = 'ANDROID') as count_android,
       count(*) filter (where r.platform = 'IOS') as count_ios
from occ o join rows r on r.rid = o.rid
group by all
), pe as (
  select row_id, property_id, selected,
         nullif(regexp_replace(event_group, '^\s+|\s+$', '', 'g'), '') as event_group, nullif(regexp_replace(event_name, '^\s+|\s+$', '', 'g'), '') as event_name,
         nullif(regexp_replace(event_description, '^\s+|\s+$', '', 'g'), '') as event_description,
         case upper(regexp_replace(platform_web, '^\s+|\s+$', '', 'g')) when 'TRUE' then true when 'FALSE' then false end as platform_web, case upper(regexp_replace(platform_android, '^\s+|\s+$', '', 'g')) when 'TRUE' then true when 'FALSE' then false end as platform_android,
         case upper(regexp_replace(platform_ios, '^\s+|\s+$', '', 'g')) when 'TRUE' then true when 'FALSE' then false end as platform_ios,
         list_filter(list_transform(regexp_split_to_array(coalesce(event_parameters, ''), '[,\n]'), lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')), lambda s: s <> '') as ep, list_filter(list_transform(regexp_split_to_array(coalesce(item_parameters, ''), '[,\n]'), lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')), lambda s: s <> '') as ip, list_filter(list_transform(regexp_split_to_array(coalesce(user_parameters, ''), '[,\n]'), lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')), lambda s: s <> '') as up
  from plan_events
), pp as (
  select row_id, property_id, selected,
         nullif(regexp_replace(parameter_group, '^\s+|\s+$', '', 'g'), '') as parameter_group, nullif(regexp_replace(parameter_display_name, '^\s+|\s+$', '', 'g'), '') as parameter_display_name,
         nullif(regexp_replace(parameter_name, '^\s+|\s+$', '', 'g'), '') as parameter_name,
         case upper(nullif(regexp_replace(parameter_scope, '^\s+|\s+$', '', 'g'), '')) when 'ITEMS' then 'ITEM' else upper(nullif(regexp_replace(parameter_scope, '^\s+|\s+$', '', 'g'), '')) end as parameter_scope,
         nullif(regexp_replace(parameter_type, '^\s+|\s+$', '', 'g'), '') as parameter_type, nullif(regexp_replace(parameter_description, '^\s+|\s+$', '', 'g'), '') as parameter_description,
         case upper(regexp_replace(platform_web, '^\s+|\s+$', '', 'g')) when 'TRUE' then true when 'FALSE' then false end as platform_web, case upper(regexp_replace(platform_android, '^\s+|\s+$', '', 'g')) when 'TRUE' then true when 'FALSE' then false end as platform_android,
         case upper(regexp_replace(platform_ios, '^\s+|\s+$', '', 'g')) when 'TRUE' then true when 'FALSE' then false end as platform_ios
  from plan_parameters
), entries as (
  select row_id, property_id, event_name, 'EVENT' as scope, unnest(ep) as name from pe
  union all select row_id, property_id, event_name, 'ITEM', unnest(ip) from pe
  union all select row_id, property_id, event_name, 'USER', unnest(up) from pe
), dict_keys as (
  select distinct property_id, parameter_name, parameter_scope from pp
), firsts as (
  select * from pe
  where event_group is not null and event_name is not null and event_description is not null
    and (coalesce(platform_web, false) or coalesce(platform_android, false) or coalesce(platform_ios, false))
  qualify row_number() over (partition by property_id, event_name order by row_id) = 1
), plan_edge as (
  select distinct e.property_id, e.event_name, e.name as parameter_name, e.scope as parameter_scope
  from entries e join firsts f on f.row_id = e.row_id
  where exists (select 1 from dict_keys d where d.property_id = e.property_id and d.parameter_name = e.name
                and d.parameter_scope = e.scope)
), listed as (
  select distinct property_id, name as parameter_name, scope as parameter_scope from entries
), dict as (
  select * from (
    select p.* from pp p
    where exists (select 1 from listed l where l.property_id = p.property_id
                  and l.parameter_name = p.parameter_name and l.parameter_scope = p.parameter_scope)
    qualify row_number() over (partition by property_id, parameter_name, parameter_scope order by row_id) = 1)
  where parameter_group is not null and parameter_display_name is not null and parameter_description is not null
    and (coalesce(platform_web, false) or coalesce(platform_android, false) or coalesce(platform_ios, false))
), globals as (
  select distinct property_id, parameter_name, parameter_scope from plan_edge where event_name = 'ga4_config'
), observed_events as (
  select distinct property_id, event_name from pdc
), expected as (
  select distinct x.property_id, x.event_name, x.parameter_name, x.parameter_scope,
         exists (select 1 from globals g where g.property_id = x.property_id and g.parameter_name = x.parameter_name
                 and g.parameter_scope = x.parameter_scope) as is_global
  from (select property_id, event_name, parameter_name, parameter_scope from plan_edge
        union all
        select o.property_id, o.event_name, g.parameter_name, g.parameter_scope
        from observed_events o join globals g on g.property_id = o.property_id) x
  where x.event_name <> 'ga4_config'
)
select p.property_id, p.event_date, p.event_name, p.parameter_name, p.parameter_scope,
       e.property_id is not null as expected, coalesce(e.is_global, false) as is_global,
       p.count_total, p.count_web, p.count_android, p.count_ios
from pdc p left join expected e using (property_id, event_name, parameter_name, parameter_scope)
union all
select e.property_id, b.as_of, e.event_name, e.parameter_name, e.parameter_scope, true, e.is_global, 0, 0, 0, 0
from expected e, bounds b
where not exists (select 1 from pdc p where p.property_id = e.property_id and p.event_name = e.event_name
                  and p.parameter_name = e.parameter_name and p.parameter_scope = e.parameter_scope)
