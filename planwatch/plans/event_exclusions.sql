-- Event names excluded from the audits ('audit') and from detection ('anomaly').
with audit_names as (
  select property_id, trim(regexp_replace(n, '^\s+|\s+$', '', 'g')) as event_name
  from audit_settings, unnest(string_split(coalesce(events_exclusion, ''), ',')) as t(n)
), anomaly_names as (
  select property_id, trim(regexp_replace(n, '^\s+|\s+$', '', 'g')) as event_name
  from audit_settings, unnest(string_split(coalesce(events_anomaly_exclusion, ''), ',')) as t(n)
)
select distinct property_id, 'audit' as applies_to, event_name from audit_names where event_name <> ''
union
select distinct property_id, 'anomaly', event_name from audit_names where event_name <> ''
union
select distinct property_id, 'anomaly', event_name from anomaly_names where event_name <> ''
