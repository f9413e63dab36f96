"""DuckDB reference queries for the results of the ``detection`` streams once all input is processed."""

from sector_uptake.plans import terms_sql as terms

STREAM_DETECTIONS = f"with {terms.MATCHES} select * from detections"

STREAM_FIRST_USE = f"""
    with {terms.MATCHES}
    select agent, nwo, ts as first_use_date, kind, event_id from matches where sets_first_use and ts is not null
    qualify row_number() over (partition by agent, nwo order by ts, kind, event_id) = 1
"""

STREAM_DAILY_ACTIVITY = f"""
    with {terms.MATCHES}
    select agent, ts::date as day, count(distinct (nwo, event_id)) as commit_count, count(distinct nwo) as repo_count
    from matches where kind = 'commit' and collected_at between ts and ts + interval 168 hours group by 1, 2
"""

STREAM_USAGE_SPELLS = f"""
    with {terms.MATCHES},
    paused as (
        select *, ts > lag(ts) over (partition by agent, nwo order by ts) + interval 336 hours as after_pause
        from matches where kind = 'commit' and ts is not null
    ),
    numbered as (
        select *, count(*) filter (after_pause) over (partition by agent, nwo order by ts) as spell from paused
    )
    select agent, nwo, min(ts) as spell_start, max(ts) as spell_end, count(distinct event_id) as commit_count
    from numbered group by agent, nwo, spell
"""
