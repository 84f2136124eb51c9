"""Reference SQL for the visit-log jobs in ``clickstream``: the same results
stated as plain SQL over the raw tables (views named like the tables), used
to test the Spark plans against an independent engine."""

VISITS_PER_PAGE_SQL = """
select fullurl, count(*) as visits from visit_log group by fullurl
"""

CATEGORY_SHARE_SQL = """
select fullurlid, count(*) as visits, 100.0 * count(*) / (select count(*) from visit_log) as share
from visit_log group by fullurlid
"""

CLICKS_PER_USER_DIST_SQL = """
with u as (select userid, count(*) as c from visit_log group by userid)
select c as clicks, count(*) as users,
       100.0 * count(*) / (select count(*) from u) as user_share,
       100.0 * c * count(*) / (select count(*) from visit_log) as click_share
from u group by c
"""

ACTIVE_DAYS_DIST_SQL = """
with u as (select userid, count(distinct ymd) as d from visit_log group by userid)
select d as days, count(*) as users, 100.0 * count(*) / (select count(*) from u) as share from u group by d
"""

DAILY_CLICK_RATE_DIST_SQL = """
with u as (select userid, count(*) * 1.0 / count(distinct ymd) as r from visit_log group by userid
           having count(distinct ymd) > 0)
select r as rate, count(*) as users, 100.0 * count(*) / (select count(*) from u) as share from u group by r
"""

CATEGORY_VARIETY_DIST_SQL = """
with u as (select userid, count(distinct fullurlid) as n from visit_log group by userid)
select n as categories, count(*) as users, 100.0 * count(*) / (select count(*) from u) as share from u group by n
"""

PAGE_POPULARITY_DIST_SQL = """
with p as (select fullurl, count(*) as v from visit_log group by fullurl)
select v as visits, count(*) as pages, 100.0 * count(*) / (select count(*) from p) as share from p group by v
"""

LONG_TAIL_PAGES_SQL = """
with p as (select fullurl, count(*) as v from visit_log group by fullurl)
select count(*) filter (where v <= 10) as pages, coalesce(sum(v) filter (where v <= 10), 0) as rows,
       100.0 * count(*) filter (where v <= 10) / count(*) as page_share,
       100.0 * coalesce(sum(v) filter (where v <= 10), 0) / sum(v) as row_share
from p
"""

PAIR_FREQUENCY_DIST_SQL = """
with p as (select userid, fullurl, count(*) as r from visit_log group by userid, fullurl)
select r as repeats, count(*) as pairs, count(*) * 1.0 / (select count(*) from p) as fraction from p group by r
"""

CATEGORY_TREE_SHARE_SQL = """
with t as (select count(*) as n from visit_log)
select substr(fullurlid, 1, 3) as prefix, null::varchar as fullurlid, true as is_total, count(*) as visits,
       100.0 * count(*) / (select n from t) as share
from visit_log group by substr(fullurlid, 1, 3)
union all
select substr(fullurlid, 1, 3), fullurlid, false, count(*), 100.0 * count(*) / (select n from t)
from visit_log group by substr(fullurlid, 1, 3), fullurlid
"""

PAGE_TYPE_SHARE_SQL = """
with a as (select case when fullurl like '%.html' then 'content' when fullurl like '%/' then 'home' else 'list' end as k
           from visit_log where fullurlid = '107001')
select k as page_type, count(*) as visits, 100.0 * count(*) / (select count(*) from a) as share from a group by k
"""

DAILY_TRAFFIC_SQL = """
select cast(timestamp_format as date) as day, count(*) as visits,
       count(*) * 1.0 / (select count(*) from visit_log) as share
from visit_log group by cast(timestamp_format as date)
"""

DATASET_SUMMARY_SQL = """
select (select count(*) from visit_log) as rows,
       (select count(*) from (select distinct userid from visit_log)) as users,
       (select count(*) from (select distinct fullurl from visit_log)) as urls,
       (select count(*) from visit_log) - (select count(*) from (
          select distinct realip, realareacode, useragent, useros, userid, clientid, timestamps, timestamp_format,
                 pagepath, ymd, fullurl, fullurlid, hostname, pagetitle, pagetitlecategoryid, pagetitlecategoryname,
                 pagetitlekw, fullreferrrer, fullreferrerurl, organickeyword, source from visit_log)) as duplicate_rows
"""

CONVERTING_USERS_CTE = """
conv as (select distinct userid from visit_log
         where userid is not null and (pagetitle like '%咨询发布成功%' or fullurl like '%askSuccess%'))
"""

CONVERSION_RATE_SQL = """
with """ + CONVERTING_USERS_CTE + """
select count(*) filter (where fullurlid = '1999001' and fullurl like '%askSuccess%') as success_rows,
       count(*) filter (where fullurlid = '1999001') as category_rows,
       100.0 * count(*) filter (where fullurlid = '1999001' and fullurl like '%askSuccess%')
             / nullif(count(*) filter (where fullurlid = '1999001'), 0) as row_share,
       (select count(*) from conv) as converting_users,
       count(distinct userid) as users,
       100.0 * (select count(*) from conv) / nullif(count(distinct userid), 0) as user_share
from visit_log
"""

COHORT_REACH_SQL = """
with """ + CONVERTING_USERS_CTE + """,
reach as (select distinct userid from visit_log where fullurl like '%/ask/question\\_%' escape '\\'
          or fullurl like '%/info/%')
select (select count(*) from conv) as converting_users,
       (select count(*) from conv join reach using (userid)) as reached_users,
       100.0 * (select count(*) from conv join reach using (userid)) / nullif((select count(*) from conv), 0) as share
"""

COHORT_CATEGORY_MIX_SQL = """
with """ + CONVERTING_USERS_CTE + """,
rows_ as (select v.* from visit_log v where v.userid in (select userid from conv))
select fullurlid, count(*) as visits, 100.0 * count(*) / (select count(*) from rows_) as share
from rows_ group by fullurlid
"""

COHORT_ROWS_SQL = """
with """ + CONVERTING_USERS_CTE + """
select * from visit_log where userid in (select userid from conv)
"""

NETWORK_PREFIXES_SQL = """
select case when realip is null then null
            when strpos(realip, '.') = 0 then realip
            when strpos(substr(realip, strpos(realip, '.') + 1), '.') = 0 then realip
            else substr(realip, 1, strpos(realip, '.') + strpos(substr(realip, strpos(realip, '.') + 1), '.') - 1)
       end as prefix,
       count(*) as visits, count(distinct userid) as users
from visit_log group by 1
"""

SCHEDULER_DAILY_STATUS_SQL = """
with r as (select cast(trigger_time as date) as day, handle_code from job_log
           where trigger_time between timestamptz '2025-10-01 00:00:00+00' and timestamptz '2025-10-31 23:59:59+00')
select day, count(handle_code) as total, count(*) filter (where handle_code = 0) as running,
       count(*) filter (where handle_code = 200) as succeeded,
       count(handle_code) - count(*) filter (where handle_code = 0) - count(*) filter (where handle_code = 200) as failed
from r group by day
union all
select null, count(handle_code), count(*) filter (where handle_code = 0), count(*) filter (where handle_code = 200),
       count(handle_code) - count(*) filter (where handle_code = 0) - count(*) filter (where handle_code = 200)
from r
"""

FREQUENT_USER_VISITS_SQL = """
select * from visit_log where userid in (select userid from visit_log where userid is not null
                                          group by userid having count(*) > 3)
"""

LAST_WEEK_VISITS_SQL = """
select * from visit_log where ymd in (select distinct ymd from visit_log where ymd is not null
                                      order by ymd desc limit 7)
"""

MARRIAGE_ARTICLE_VISITS_SQL = """
select * from visit_log where fullurlid = '107001' and fullurl like '%hunyin%' and fullurl like '%.html'
"""

URL_VARIANTS_SQL = """
select id, fullurl, strpos(fullurl, '?') > 0 as has_query, regexp_matches(fullurl, '_.\\.html') as looks_paged
from visit_log where fullurl is not null and (strpos(fullurl, '?') > 0 or regexp_matches(fullurl, '_.\\.html'))
"""

QUERY_STRINGS_CUT_SQL = """
select id, fullurl,
       case when fullurlid is not distinct from '1999001' then fullurl
            when strpos(fullurl, '?') > 0 then substr(fullurl, 1, strpos(fullurl, '?') - 1)
            else fullurl end as url
from visit_log
"""

PAGED_URLS_RESTORED_SQL = """
select id, fullurl,
       case when fullurlid = '107001' and strpos(fullurl, '.html') > 0
                 and regexp_matches(fullurl, '_[0-9]{1,2}\\.[^._]*$')
            then regexp_replace(fullurl, '_[0-9]{1,2}\\.[^._]*$', '.html') else fullurl end as url
from visit_log
"""

FIRST_VISITS_PER_USER_SQL = """
select * from (select *, cast(row_number() over (partition by userid order by timestamp_format, id) as integer) as seq
               from visit_log) where seq <= 5
"""

FIRST_VISIT_PER_PAGE_SQL = """
select * exclude (rn) from (select *, row_number() over (partition by userid, fullurl order by timestamp_format, id) as rn
                            from visit_log) where rn = 1
"""

URL_DICTIONARY_SQL = """
select fullurl as value, cast(row_number() over (order by fullurl) - 1 as bigint) as id
from (select distinct fullurl from visit_log where fullurl is not null)
"""

SUCCESS_MARKER_CHECK_SQL = """
select 'marker_title' as kind, pagetitle as value, count(*) as rows from visit_log
where fullurl like '%askSuccess%' group by pagetitle
union all
select 'title_no_marker', fullurl, count(*) from visit_log
where pagetitle like '%咨询发布成功%' and (fullurl is null or fullurl not like '%askSuccess%') group by fullurl
"""

TITLE_CATEGORIES_SQL = """
with p as (select distinct pagetitlecategoryid, pagetitlecategoryname from visit_log
           where pagetitlecategoryname is null or pagetitlecategoryname <> '0')
select p.*, count(*) over (partition by pagetitlecategoryid) as names_per_id from p
"""

URL_RULE_CHECK_SQL = """
with v as (select row_number() over () as rid, fullurlid, fullurl from visit_log),
m as (select v.rid, min(r.rule_no) as rule_no from v join url_rules r
      on v.fullurlid = r.fullurlid and v.fullurl like r.pattern group by v.rid)
select distinct v.fullurlid, coalesce(r.tag, v.fullurl) as tag
from v left join m using (rid) left join url_rules r on r.rule_no = m.rule_no
"""

FIRST_GAP_DIST_SQL = """
with o as (select userid, timestamp_format as t,
                  row_number() over (partition by userid order by timestamp_format) as rn
           from visit_log where userid is not null),
g as (select userid, epoch(max(t)) - epoch(min(t)) as gap from o where rn <= 2 group by userid having count(*) = 2),
k as (select * from g where gap > 0),
m as (select unnest(range(1, 31)) as minutes)
select cast(minutes as integer) as minutes,
       (select count(*) from k where gap <= 60 * minutes) as within,
       100.0 * (select count(*) from k where gap <= 60 * minutes) / (select count(*) from k) as cum_share,
       100.0 * (select count(*) from k where gap >= 60 * minutes and gap < 60 * (minutes + 1)) / (select count(*) from k)
         as bin_share
from m
"""

CONTENT_COLUMNS = """realip, realareacode, useragent, useros, userid, clientid, timestamps, timestamp_format, pagepath,
ymd, fullurl, fullurlid, hostname, pagetitle, pagetitlecategoryid, pagetitlecategoryname, pagetitlekw, fullreferrrer,
fullreferrerurl, organickeyword, source"""

CLEANED_VISIT_LOG_SQL = f"""
with c as (select distinct {CONTENT_COLUMNS} from visit_log),
p as (select *, coalesce(fullurlid = '107001' and strpos(fullurl, '.html') > 0
                         and regexp_matches(fullurl, '_[0-9]{{1,2}}\\.[^._]*$'), false) as is_paged from c),
r as (select *, case when is_paged then regexp_replace(fullurl, '_[0-9]{{1,2}}\\.[^._]*$', '.html')
                     else fullurl end as restored from p)
select {CONTENT_COLUMNS},
       case when fullurlid is not distinct from '1999001' then restored
            when strpos(restored, '?') > 0 then substr(restored, 1, strpos(restored, '?') - 1)
            else restored end as url,
       is_paged
from r
"""

VISIT_LOG_SPLIT_SQL = """
with t as (select id, timestamp_format as ts from visit_log where timestamp_format is not null),
n as (select count(*) as n from t),
o as (select ts, row_number() over (order by ts) - 1 as pos from t),
c as (select (select ts from o where pos = floor(n * 0.8)) as c1,
             (select ts from o where pos = floor(n * 0.8) + floor(n * 0.1)) as c2 from n)
select id, case when c1 is null or ts < c1 then 'train' when c2 is null or ts < c2 then 'valid' else 'test' end as part
from t, c
"""

INTERACTIONS_CTE = f"""
days as (select distinct ymd from visit_log where ymd is not null order by ymd desc limit 30),
c as (select distinct {CONTENT_COLUMNS} from visit_log where ymd in (select ymd from days)),
u1 as (select * from c where userid in (select userid from c where userid is not null
                                        group by userid having count(*) > 1)),
f as (select distinct userid, split_part(fullurl, '?', 1) as fullurl, timestamp_format from u1
      where fullurlid = '101003' and fullurl is not null and fullurl not like '%askSuccess%'),
p as (select * from f where userid in (select userid from f group by userid having count(*) > 1)),
enc as (select userid, fullurl, timestamp_format, dense_rank() over (order by userid) - 1 as uid,
               dense_rank() over (order by fullurl) - 1 as pid from p),
sn as (select count(*) as n from enc),
so as (select timestamp_format, row_number() over (order by timestamp_format) - 1 as pos from enc),
cut as (select (select timestamp_format from so where pos = floor(n * 0.8)) as c1 from sn),
split as (select enc.*, case when c1 is null or timestamp_format < c1 then 'train' else 'valid' end as part
          from enc, cut)
"""

INTERACTIONS_SQL = f"""
with {INTERACTIONS_CTE}
select userid, fullurl, timestamp_format, cast(uid as bigint) as uid, cast(pid as bigint) as pid from enc
"""

INTERACTION_RATINGS_SQL = f"""
with {INTERACTIONS_CTE}
select cast(uid as bigint) as uid, cast(pid as bigint) as pid,
       cast(case when count(*) <= 8 then count(*) when count(*) <= 23 then 9 else 10 end as double) as rating
from enc where uid in (select uid from enc group by uid having count(distinct (pid, timestamp_format)) > 1)
group by uid, pid
"""

SPLIT_RATINGS_SQL = f"""
with {INTERACTIONS_CTE}
select part, cast(uid as bigint) as uid, cast(pid as bigint) as pid,
       cast(case when count(*) <= 8 then count(*) when count(*) <= 23 then 9 else 10 end as double) as rating
from split group by part, uid, pid
"""

RULE_BASKETS_SQL = f"""
with {INTERACTIONS_CTE}
select userid, list_sort(list(distinct fullurl)) as items from split where part = 'train'
group by userid having count(distinct fullurl) >= 2
"""

NEXT_VISIT_PAIRS_SQL = f"""
with {INTERACTIONS_CTE},
o as (select userid, fullurl, timestamp_format as t,
             row_number() over (partition by userid order by timestamp_format, fullurl) as rn
      from split where part = 'valid'),
a as (select * from o where rn = 1), b as (select * from o where rn = 2)
select a.userid, a.fullurl as first_url,
       case when b.t is not null and epoch(b.t) - epoch(a.t) < 360 then b.fullurl end as next_url
from a left join b using (userid)
where b.t is null or b.t > a.t
"""

WINDOW_PAIRS_SQL = f"""
with {INTERACTIONS_CTE},
v as (select userid, fullurl, timestamp_format as t from split where part = 'valid'),
fw as (select userid, arg_min(fullurl, (t, fullurl)) as u0, min(t) as t0 from v group by userid),
w as (select f.userid, list_sort(list(distinct v.fullurl)) as urls_out from fw as f join v using (userid)
      where v.t <= f.t0 + interval 420 second and v.fullurl <> f.u0 group by f.userid)
select f.userid, [f.u0] as urls_in, coalesce(w.urls_out, []) as urls_out from fw as f left join w using (userid)
"""

CONVERSION_ROWS_SQL = f"""
with c as (select distinct {CONTENT_COLUMNS} from visit_log where userid is not null),
g as (select userid, timestamp_format as t, fullurl,
             coalesce(pagetitle like '%咨询发布成功%', false) or coalesce(fullurl like '%askSuccess%', false) as s
      from c),
h as (select *, not s and coalesce(fullurl like '%http://www.lawhelp.example/ask/ask.php%', false) as r from g),
fs as (select userid, min(t) filter (where s) as ts from h group by userid),
used as (select h.*, fs.ts from h join fs using (userid) where fs.ts is null or h.t < fs.ts)
select userid, floor((epoch_ms(max(t)) - epoch_ms(min(t))) / 60) / 1000 as visit_duration,
       cast(count(*) as double) as visit_count, cast(count(*) filter (where r) as double) as visit_relevant_count,
       case when max(ts) is not null then 1.0 else 0.0 end as label
from used group by userid
"""

CAPPED_ROWS_SQL = f"""
with x as ({CONVERSION_ROWS_SQL})
select userid, least(visit_duration, 100.0) as visit_duration,
       case when visit_count <= 20 then visit_count when visit_count < 50 then 20 + (visit_count - 20) / 6
            else 25.0 end as visit_count,
       least(visit_relevant_count, 5.0) as visit_relevant_count, label
from x
"""

FEATURE_SUMMARY_SQL = f"""
with x as ({CONVERSION_ROWS_SQL}),
l as (select 'visit_duration' as feature, visit_duration as v from x union all
      select 'visit_count', visit_count from x union all
      select 'visit_relevant_count', visit_relevant_count from x union all
      select 'label', label from x)
select feature, count(v) as count, avg(v) as mean, stddev_samp(v) as stddev, min(v) as min, max(v) as max
from l group by feature
"""

VISIT_COUNT_HISTOGRAM_SQL = f"""
with x as ({CONVERSION_ROWS_SQL})
select cast(trunc(visit_count / 5) as bigint) as bucket, count(*) as users,
       100.0 * count(*) / (select count(*) from x) as share
from x group by 1
"""

IMPORTED_VISIT_LOG_SQL = "select * from visit_log"

MONTHLY_TRAFFIC_SQL = """
select cast(date_trunc('month', timestamp_format) as date) as month, count(*) as visits,
       count(*) * 1.0 / (select count(*) from visit_log) as share
from visit_log group by 1
"""

TITLE_CATEGORY_VARIETY_DIST_SQL = """
with u as (select userid, count(distinct pagetitlecategoryid) as n from visit_log group by userid)
select n as categories, count(*) as users, 100.0 * count(*) / (select count(*) from u) as share from u group by n
"""

PATH_ROWS_CTE = """
base as (select id, userid, fullurl, timestamp_format from visit_log
         where fullurlid = '107001' and fullurl like '%hunyin%'),
pop as (select * from base where userid is not null
        and fullurl in (select fullurl from base group by fullurl having count(*) > 10)),
firsts as (select userid, fullurl, timestamp_format from (
             select *, row_number() over (partition by userid, fullurl order by timestamp_format, id) as rn from pop)
           where rn = 1),
content as (select * from firsts where fullurl like '%.html'),
rep as (select * from content where userid in (select userid from content group by userid having count(*) > 1)),
dict as (select fullurl, dense_rank() over (order by fullurl) - 1 as pid from (select distinct fullurl from rep)),
coded as (select r.userid, r.timestamp_format, d.pid from rep r join dict d using (fullurl)),
ranked as (select *, row_number() over (partition by userid order by timestamp_format, pid) as rn from coded),
paths as (select userid, list(cast(pid as bigint) order by rn) as path, cast(count(*) as integer) as length
          from ranked where rn <= 200 group by userid),
vectors as (select userid, list_transform(range(1, 29), lambda i: cast(coalesce(path[i], -1) as double)) as vector
            from paths)
"""

CLEANED_PATH_ROWS_SQL = f"with {PATH_ROWS_CTE} select userid, fullurl, timestamp_format from rep"

USER_PATHS_SQL = f"with {PATH_ROWS_CTE} select userid, path, length from paths"

PATH_VECTORS_SQL = f"with {PATH_ROWS_CTE} select userid, vector from vectors"

POSITION_DISTRIBUTION_SQL = f"""
with {PATH_ROWS_CTE},
cells as (select userid, unnest(range(1, 29)) as position, unnest(vector) as v from vectors)
select cast(position as integer) as position, cast(v as bigint) as pid, count(*) as users from cells group by 1, 2
"""

SCALED_ROWS_SQL = f"""
with x as ({CAPPED_ROWS_SQL}),
s as (select stddev_samp(visit_duration) as s1, stddev_samp(visit_count) as s2, stddev_samp(visit_relevant_count) as s3
      from x)
select userid, [case when s1 > 0 then visit_duration / s1 else 0.0 end,
                case when s2 > 0 then visit_count / s2 else 0.0 end,
                case when s3 > 0 then visit_relevant_count / s3 else 0.0 end] as features, label
from x, s
"""

FEATURE_CORRELATIONS_SQL = f"""
with x as ({CONVERSION_ROWS_SQL}),
l as (select unnest(['visit_duration', 'visit_count', 'visit_relevant_count', 'label']) as name,
             unnest([visit_duration, visit_count, visit_relevant_count, label]) as v, userid from x),
pairs as (select a.name as a, b.name as b, a.v as va, b.v as vb from l a join l b using (userid)),
agg as (select a, b, corr(va, vb) as r, stddev_samp(va) as sa, stddev_samp(vb) as sb from pairs group by a, b)
select a, b, case when sa > 0 and sb > 0 then (case when a = b then 1.0 else r end) end as r from agg
"""

VISIT_SESSIONS_CTE = f"""
c as (select distinct {CONTENT_COLUMNS} from visit_log where userid is not null),
g as (select userid, timestamp_format as t, fullurl, source,
             coalesce(pagetitle like '%咨询发布成功%', false) or coalesce(fullurl like '%askSuccess%', false) as s,
             t > lag(t) over (partition by userid order by timestamp_format) + interval 30 minute as gap
      from c),
n as (select *, 1 + count(*) filter (where gap) over (partition by userid order by t) as session_no from g),
b as (select userid, session_no, min(t) as start_time from n group by all),
sessions as (
  select userid, session_no, start_time, max(t) as end_time, count(*) as visits, count(distinct fullurl) as pages,
         min(fullurl) filter (where t = start_time) as entry_url, min(source) filter (where t = start_time) as entry_source,
         bool_or(s) as converted,
         bool_or(s or coalesce(fullurl like '%http://www.lawhelp.example/ask/ask.php%', false)) as asked
  from n join b using (userid, session_no) group by userid, session_no, start_time)
"""

VISITOR_SESSIONS_SQL = f"with {VISIT_SESSIONS_CTE} select * exclude (asked) from sessions"

SOURCE_CONVERSIONS_SQL = f"""
with {VISIT_SESSIONS_CTE}
select entry_source, count(*) as sessions, count(distinct userid) as visitors, count(*) filter (where visits = 1) as bounces,
       count(*) filter (where asked) as asked, count(*) filter (where converted) as converted,
       100.0 * count(*) filter (where converted) / count(*) as conversion_share
from sessions group by entry_source
"""

WEEKLY_RETURN_COHORTS_SQL = """
with w as (select distinct userid, cast(date_trunc('week', timestamp_format) as date) as week from visit_log
           where userid is not null),
f as (select userid, min(week) as cohort_week from w group by userid),
s as (select cohort_week, count(*) as cohort_users from f group by cohort_week)
select cohort_week, cast((week - cohort_week) / 7 as integer) as weeks_later, count(*) as users, cohort_users,
       100.0 * count(*) / cohort_users as share
from w join f using (userid) join s using (cohort_week) group by cohort_week, week, cohort_users
"""

DAILY_TRAFFIC_STORE_SQL = f"""
select ymd, count(*) as visits, count(distinct userid) as users, count(distinct fullurl) as pages
from (select distinct {CONTENT_COLUMNS} from visit_log) group by ymd
"""
