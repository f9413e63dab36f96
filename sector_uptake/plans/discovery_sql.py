"""DuckDB SQL reference queries for the jobs in ``discovery``."""

from sector_uptake.plans.terms_sql import EARLIEST_FIRST_USE, EVENT_ROWS, ascii_lower

SIGNATURE_DISCOVERY_JOB = f"""
    with {EVENT_ROWS}, {EARLIEST_FIRST_USE},
    cuts as (
        select kind, nwo, ts, 'author' as field, author as cut from event_rows
        union all select kind, nwo, ts, 'message', unnest(string_split(message, chr(10))) from event_rows
        union all select kind, nwo, ts, 'description', unnest(string_split(description, chr(10))) from event_rows
        union all select kind, nwo, ts, 'title', split_part(title, ' ', 1) from event_rows
        union all select kind, nwo, ts, 'head_branch', regexp_extract(head_branch, '^[^/]*/') from event_rows
    ),
    debuts as (
        select kind, field, {ascii_lower("trim(cut, ' ' || chr(9) || chr(13))")} as pattern, nwo, min(ts) as ts
        from cuts where ts is not null and pattern != '' group by all
    ),
    spread as (select kind, field, pattern, count(*) as repo_count from debuts group by all),
    timely as (
        select agent, kind, field, pattern, count(*) as hits from debuts join earliest using (nwo)
        where abs(epoch_us(ts) - epoch_us(first_use_date)) <= 168 * 3600000000 group by all
    )
    select agent, kind, field, pattern, repo_count, hits, hits / repo_count as share,
           exists (
               from detection_rules r
               where r.agent = t.agent and r.kind = t.kind and r.field = t.field
                 and case r.match_type when 'contains' then contains(t.pattern, {ascii_lower("r.pattern")})
                                       when 'prefix' then starts_with(t.pattern, {ascii_lower("r.pattern")})
                                       else t.pattern = {ascii_lower("r.pattern")} end
           ) as known
    from timely t join spread using (kind, field, pattern) where hits >= 20 and 2 * hits >= repo_count
"""
