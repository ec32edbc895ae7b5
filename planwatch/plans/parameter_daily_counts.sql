-- Daily parameter occurrences per event, name and scope in the look-back.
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
)
select r.property_id, r.event_date, r.event_name, o.name as parameter_name, o.scope as parameter_scope,
       count(*) as count_total,
       count(*) filter (where r.platform = 'WEB') as count_web,
       count(*) filter (where r.platform = 'ANDROID') as count_android,
       count(*) filter (where r.platform = 'IOS') as count_ios
from occ o join rows r on r.rid = o.rid
group by all
