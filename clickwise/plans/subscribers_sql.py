"""Reference SQL for the subscriber jobs in ``subscribers`` and ``io``: the
same results stated as plain SQL over the raw tables, used to test the Spark
plans against an independent engine."""

ACCOUNT_FILTER = """
owner_name not in ('EA级','EB级','EC级','ED级','EE级') and owner_code not in ('02','09','10')
and sm_name in ('珠江宽频','数字电视','互动电视','甜果电视')
"""
STATUS_FILTER = "run_name in ('正常','主动暂停','欠费暂停','主动销户')"

CLEANED_BILLS_SQL = f"select distinct * from bill_events where {ACCOUNT_FILTER}"

CLEANED_ORDERS_SQL = f"select distinct * from product_orders where {ACCOUNT_FILTER} and {STATUS_FILTER}"

CLEANED_STATUS_EVENTS_SQL = f"select distinct * from account_events where {ACCOUNT_FILTER} and {STATUS_FILTER}"

CLEANED_VIEWING_SQL = f"""
select distinct * from tv_viewing where {ACCOUNT_FILTER}
  and duration between 20000 and 18000000 and phone_no <> '5401487'
  and (res_type <> 0 or second(origin_time) <> 0 or second(end_time) <> 0)
"""

CLEANED_MASTER_SQL = f"""
with a as (select distinct * from subscriber_msg where {ACCOUNT_FILTER}),
n as (select phone_no, max(run_time) as run_time from a where phone_no is not null group by phone_no)
select a.* from a join n on a.phone_no = n.phone_no and a.run_time = n.run_time where {STATUS_FILTER}
"""

TV_SPEND_LABELS_SQL = f"""
with b as ({CLEANED_BILLS_SQL}),
f as (select phone_no, sum(coalesce(should_pay, 0) - coalesce(favour_fee, 0)) / 3 as fee from b
      where sm_name like '%电视%' group by phone_no)
select phone_no,
       case when fee > -26.5 and fee < 26.5 then '电视超低消费' when fee >= 26.5 and fee < 46.5 then '电视低消费'
            when fee >= 46.5 and fee < 66.5 then '电视中等消费' when fee >= 66.5 then '电视高消费' end as label,
       '电视消费水平' as parent_label
from f
"""

BROADBAND_SPEND_LABELS_SQL = f"""
with b as ({CLEANED_BILLS_SQL}),
f as (select phone_no, sum(coalesce(should_pay, 0) - coalesce(favour_fee, 0)) / 3 as fee from b
      where sm_name = '珠江宽频' group by phone_no)
select phone_no,
       case when fee <= 25 then '宽带低消费' when fee > 25 and fee <= 45 then '宽带中消费'
            when fee > 45 then '宽带高消费' end as label,
       '宽带消费水平' as parent_label
from f
"""

FEE_CONTENT_LABELS_SQL = f"""
with b as ({CLEANED_BILLS_SQL})
select distinct phone_no,
       case when fee_code in ('0J','0B','0Y') then '直播' when fee_code = '0X' then '应用'
            when fee_code = '0T' then '付费频道' when fee_code in ('0W','0L','0Z','0K') then '宽带'
            when fee_code = '0D' then '点播' when fee_code = '0H' then '回看'
            when fee_code = '0U' then '有线电视收视费' end as label,
       '消费内容' as parent_label
from b
"""

BRAND_LABELS_SQL = f"""
with m as ({CLEANED_MASTER_SQL})
select phone_no, case when sm_name in ('互动电视','数字电视','甜果电视','珠江宽频') then sm_name end as label,
       '业务品牌' as parent_label
from m
"""

TV_TENURE_LABELS_SQL = f"""
with m as ({CLEANED_MASTER_SQL}),
t as (select phone_no, max(date '2025-12-01' - cast(open_time as date)) / 365 as T from m
      where sm_name like '%电视%' and open_time is not null group by phone_no)
select phone_no, case when T > 8 then '老用户' when T > 4 and T <= 8 then '中等用户' when T <= 4 then '新用户' end
       as label, '电视入网程度' as parent_label
from t
"""

BROADBAND_TENURE_LABELS_SQL = f"""
with m as ({CLEANED_MASTER_SQL}),
t as (select phone_no, max(date '2025-12-01' - cast(open_time as date)) / 365 as T from m
      where sm_name = '珠江宽频' and sm_code = 'b0' and force like '%宽带生效%' group by phone_no)
select phone_no, case when T > 6 then '老用户' when T > 2 and T <= 6 then '中等用户' when T <= 2 then '新用户' end
       as label, '宽带入网程度' as parent_label
from t
"""

DISTRICT_COUNTS_SQL = """
with a as (select distinct phone_no,
  case when addressoj like '%天河区%' then '天河' when addressoj like '%海珠区%' then '海珠'
       when addressoj like '%增城%' then '增城' when addressoj like '%花都%' then '花都'
       when addressoj like '%黄埔%' then '黄埔' when addressoj like '%越秀%' then '越秀'
       when addressoj like '%南沙%' then '南沙' when addressoj like '%荔湾%' then '荔湾'
       when addressoj like '%白云%' then '白云' when addressoj like '%从化%' then '从化'
       when addressoj like '%番禺%' then '番禺' when addressoj like '%萝岗%' then '萝岗' else '其他' end as area
  from subscriber_msg)
select area, count(phone_no) as subscribers from a group by area
"""

ACTIVITY_FLAGS_SQL = f"""
with m as ({CLEANED_MASTER_SQL}), v as ({CLEANED_VIEWING_SQL}), o as ({CLEANED_ORDERS_SQL}),
w as (select phone_no from v where origin_time >= timestamptz '2025-11-01 00:00:00+00'
      group by phone_no having sum(duration) > 18936000),
g as (select distinct phone_no from o where run_name = '正常' and offername is not null
      and offername not in ('废','赠送','免费体验','提速','提价','转网优惠','测试','虚拟','空包')
      and offername not like '%宽带%')
select distinct m.phone_no,
       cast(case when m.phone_no in (select phone_no from w) and m.phone_no in (select phone_no from g)
                 then 1 else 0 end as integer) as active
from m
"""

BILLS_THREE_MONTHS_ON_SQL = """
select * replace (cast(cast(year_month + interval 3 month as date) as timestamptz) as year_month) from bill_events
"""

FEE_CODE_COUNTS_REFERENCE_SQL = """
select phone_no, fee_code, count(*) as n from bill_events group by phone_no, fee_code
"""

REPLAY_ORDER_DAY_SQL = """
select * replace (optdate + interval 169 day as optdate, effdate + interval 169 day as effdate,
                  expdate + interval 169 day as expdate, orderdate + interval 169 day as orderdate)
from product_orders
where optdate >= timestamptz '2025-06-15 00:00:00+00' and optdate < timestamptz '2025-06-16 00:00:00+00'
"""

VIEWING_LOOKBACK_SQL = """
select phone_no, origin_time, end_time, duration, station_name, res_type, sm_name from tv_viewing
where origin_time > timestamptz '2025-11-01 00:00:00+00'
"""

VIEWING_WEEK_PARTITIONS_SQL = """
select coalesce(strftime(origin_time, '%G%V'), 'none') as week, count(*) as rows from tv_viewing group by 1
"""

VIEWING_RECENT_DAYS_SQL = """
select * from tv_viewing
where origin_time > timestamptz '2025-11-21 00:00:00+00' and strftime(origin_time, '%G%V') in ('202547', '202548')
"""

PARSED_ORDERS_CTE = """
parts as (select msg_id, arrived_at, string_split(line, ';') as f from order_feed),
costs as (select msg_id, arrived_at, case when len(f) >= 15 then f[15] end as t from parts),
parsed as (select msg_id, arrived_at,
                  coalesce(t is not null and lower(t) <> 'null' and not starts_with(t, 'YH')
                           and regexp_matches(trim(t), '^[+-]?[0-9]+(\\.[0-9]+)?$'), false) as valid,
                  t from costs),
priced as (select msg_id, arrived_at, valid, case when valid then cast(trim(t) as double) end as cost from parsed)
"""

PARSED_ORDERS_SQL = f"""
with {PARSED_ORDERS_CTE}
select msg_id, valid, cost from priced
"""

ALL_TIME_TOTALS_SQL = f"""
with {PARSED_ORDERS_CTE}
select count(*) as total_orders, count(*) filter (where valid) as total_valid_orders,
       coalesce(sum(cost), 0.0) as total_cost from priced
"""

TEN_SECOND_METRICS_SQL = f"""
with {PARSED_ORDERS_CTE}
select make_timestamp(cast(floor(epoch_ms(arrived_at) / 10000) as bigint) * 10000000) as window_start,
       count(*) as orders, count(*) filter (where valid) as valid_orders, coalesce(sum(cost), 0.0) as revenue
from priced group by 1
"""

HOURLY_TOTALS_SQL = f"""
with {PARSED_ORDERS_CTE},
b as (select min(arrived_at) as lo, max(arrived_at) as hi from order_feed),
h as (select unnest(generate_series(date_trunc('hour', lo) + interval 1 hour,
                                     case when date_trunc('hour', hi) = hi then hi
                                          else date_trunc('hour', hi) + interval 1 hour end,
                                     interval 1 hour)) as H from b)
select strftime(H, '%Y%m%d%H') as hour_key,
       (select count(*) from priced where arrived_at < H) as total_orders,
       (select count(*) from priced where arrived_at < H and valid) as valid_orders,
       (select coalesce(sum(cost), 0.0) from priced where arrived_at < H) as total_cost
from h
"""

EFFECTIVE_ORDERS_CTE = f"""
o as ({CLEANED_ORDERS_SQL}),
e as (select * from o where effdate < timestamptz '2025-12-01 00:00:00+00'
      and timestamptz '2025-12-01 00:00:00+00' < expdate)
"""

BANDWIDTH_LABELS_SQL = f"""
with {EFFECTIVE_ORDERS_CTE},
n as (select phone_no, max(optdate) as m from e group by phone_no),
top as (select e.* from e join n on e.phone_no = n.phone_no and e.optdate = n.m)
select phone_no, prodname as label, '宽带产品带宽' as parent_label from top where sm_name = '珠江宽频'
"""

OFFER_LABELS_SQL = f"""
with {EFFECTIVE_ORDERS_CTE},
b as (select * from e where cost > 0 and offername not like '%空包%'),
tv as (select * from b where sm_name like '%电视%' and mode_time = 'Y' and prodstatus = 'YY'),
main as (select * from tv where offertype = 0),
mn as (select phone_no, max(optdate) as m from main group by phone_no),
bb as (select * from b where sm_name like '%珠江宽频%'),
bn as (select phone_no, max(optdate) as m from bb group by phone_no)
select main.phone_no, main.offername as label, '销售品名称' as parent_label
from main join mn on main.phone_no = mn.phone_no and main.optdate = mn.m
union all
select phone_no, offername, '销售品名称' from tv where offertype = 1
union all
select bb.phone_no, bb.offername, '销售品名称' from bb join bn on bb.phone_no = bn.phone_no and bb.optdate = bn.m
"""

RETENTION_FEATURE_ROWS_SQL = f"""
with b as ({CLEANED_BILLS_SQL}), e as ({CLEANED_STATUS_EVENTS_SQL}), v as ({CLEANED_VIEWING_SQL}),
c as (select phone_no, cast(sum(should_pay) as double) / 3 as consume from b
      where sm_name not like '%珠江宽频%' group by phone_no),
mb as (select phone_no, run_time,
              (2025 - year(run_time)) * 12 + (12 - month(run_time)) as months,
              day(run_time) as d2, last_day(cast(run_time as date)) = cast(run_time as date) as end2,
              epoch(run_time) - epoch(date_trunc('day', run_time)) as s2
       from e),
j as (select phone_no, max(round(case when d2 = 1 then months
                                      else months + ((1 - d2) * 86400 - s2) / (31.0 * 86400) end, 8)) / 12
             as join_time
      from mb group by phone_no),
d as (select phone_no, cast(sum(duration) as double) / 3600000 / count(*) as count_duration from v group by phone_no)
select c.phone_no, c.consume, j.join_time, d.count_duration from c join j using (phone_no) join d using (phone_no)
"""

RETENTION_TRAINING_ROWS_SQL = f"""
with f as ({RETENTION_FEATURE_ROWS_SQL}), m as ({CLEANED_MASTER_SQL}), a as ({ACTIVITY_FLAGS_SQL}),
l as (select distinct phone_no from m where run_name in ('主动销户', '主动暂停')),
s as (select distinct phone_no from a where active = 1)
select f.*, case when f.phone_no in (select phone_no from l) then 0.0 else 1.0 end as label
from f where f.phone_no in (select phone_no from l) or f.phone_no in (select phone_no from s)
"""

FEE_CONTENT_RULE_ROWS_SQL = f"""
with b as ({CLEANED_BILLS_SQL})
select phone_no,
       case when fee_code in ('0J','0B','0Y') then '直播' when fee_code = '0X' then '应用'
            when fee_code = '0T' then '付费频道' when fee_code in ('0W','0L','0Z','0K') then '宽带'
            when fee_code = '0D' then '点播' when fee_code = '0H' then '回看'
            when fee_code = '0U' then '有线电视收视费' end as label,
       '消费内容' as parent_label
from b
"""

CLEANED_TABLE_COUNTS_SQL = f"""
select 'tv_viewing' as table_name, (select count(*) from tv_viewing) as rows_in,
       (select count(*) from ({CLEANED_VIEWING_SQL})) as rows_out
union all select 'subscriber_msg', (select count(*) from subscriber_msg), (select count(*) from ({CLEANED_MASTER_SQL}))
union all select 'account_events', (select count(*) from account_events),
                 (select count(*) from ({CLEANED_STATUS_EVENTS_SQL}))
union all select 'bill_events', (select count(*) from bill_events), (select count(*) from ({CLEANED_BILLS_SQL}))
union all select 'product_orders', (select count(*) from product_orders), (select count(*) from ({CLEANED_ORDERS_SQL}))
"""

ORDER_DOCUMENTS_SQL = "select * from product_orders"

METRIC_CELLS_SQL = f"""
with t as ({ALL_TIME_TOTALS_SQL}), h as ({HOURLY_TOTALS_SQL})
select 'totalcost' as key, cast(total_cost as double) as value from t
union all select 'totalOrders', cast(total_orders as double) from t
union all select 'totalValidOrders', cast(total_valid_orders as double) from t
union all select hour_key || '_totalcost', cast(total_cost as double) from h
union all select hour_key || '_totalorders', cast(total_orders as double) from h
union all select hour_key || '_validorders', cast(valid_orders as double) from h
"""

VIEWING_TAGS_SQL = """
select terminal_no, phone_no, origin_time,
       case when strpos(vod_cat_tags, '[') > 0
            then try(from_json(vod_cat_tags, '[{"name": "VARCHAR", "tags": ["VARCHAR"]}]')) end as cat_tags
from tv_viewing
"""

_DATED_LABELS_SQL = f"""
select distinct phone_no, parent_label, label from (
  select phone_no, label, parent_label from ({BANDWIDTH_LABELS_SQL})
  union all select phone_no, label, parent_label from ({OFFER_LABELS_SQL})
  union all select phone_no, label, parent_label from ({TV_TENURE_LABELS_SQL})
  union all select phone_no, label, parent_label from ({BROADBAND_TENURE_LABELS_SQL})) where label is not null
"""

PROFILE_CHANGES_SQL = f"""
with later as ({_DATED_LABELS_SQL}), earlier as ({_DATED_LABELS_SQL.replace("2025-12-01", "2025-11-01")})
select *, 'gained' as change from (select * from later except select * from earlier)
union all select *, 'lost' from (select * from earlier except select * from later)
"""

CHANNEL_HOUR_RATINGS_SQL = f"""
with v as (select station_name, phone_no, epoch_us(origin_time) as s, epoch_us(origin_time) + duration * 1000 as e
           from ({CLEANED_VIEWING_SQL})),
h as (select station_name, phone_no, s, e, unnest(range(s // 3600000000, (e - 1) // 3600000000 + 1)) as h from v),
p as (select station_name, phone_no, h, greatest(s, h * 3600000000) as s, least(e, (h + 1) * 3600000000) as e from h),
-- The most viewings run at a moment when one of them begins.
o as (select a.station_name, a.h, a.phone_no, a.s, a.e, count(*) as running
      from (select *, row_number() over () as i from p) a
      join p b on a.station_name is not distinct from b.station_name and a.h = b.h and b.s <= a.s and a.s < b.e
      group by a.i, a.station_name, a.h, a.phone_no, a.s, a.e)
select station_name, to_timestamp(h * 3600) as hour_start, count(distinct phone_no) as viewers,
       sum(e - s) / 3600000000 as watched_hours, max(running) as peak
from o group by station_name, h
"""

_ACCOUNT_STATES_SQL = f"""
select phone_no, sm_name, run_time as since, min(run_name) as status
from ({CLEANED_BILLS_SQL.replace("bill_events", "account_events")}) where run_time is not null and run_name is not null
group by all
"""

ORDER_ACCOUNT_STATUS_SQL = f"""
select o.phone_no, o.sm_name, o.orderno, o.optdate, o.prodname, s.status, s.since as status_since
from ({CLEANED_ORDERS_SQL}) o asof left join ({_ACCOUNT_STATES_SQL}) s
  on o.phone_no = s.phone_no and o.sm_name = s.sm_name and o.optdate >= s.since
"""

BLOCKED_ACCOUNT_VIEWING_SQL = f"""
with p as (select *, epoch_us(since) as s, epoch_us(lead(since) over (partition by phone_no, sm_name order by since)) as e
           from ({_ACCOUNT_STATES_SQL})),
v as (select phone_no, sm_name, epoch_us(origin_time) as s, epoch_us(origin_time) + duration * 1000 as e
      from ({CLEANED_VIEWING_SQL}))
select p.phone_no, p.sm_name, p.since, p.status, count(*) as viewings,
       sum(least(v.e, coalesce(p.e, v.e)) - greatest(v.s, p.s)) / 3600000000 as watched_hours
from p join v on p.phone_no = v.phone_no and p.sm_name = v.sm_name and v.s < coalesce(p.e, v.e) and p.s < v.e
where p.status like '%暂停%' or p.status like '%销户%'
group by p.phone_no, p.sm_name, p.since, p.status
"""
