"""DuckDB reference queries for the results of the ``usage`` jobs."""

from sector_uptake.plans import terms_sql as terms

_COMMITS_CTE = "commits as (select nwo, event_id, min(ts) as ts from repo_commits where ts is not null group by all)"

_FORK_FAMILIES_CTES = """
    links as (select distinct a.nwo, b.nwo as other from repo_commits a join repo_commits b using (event_id)),
    reachable(nwo, other) as (
        select nwo, other from links union select r.nwo, l.other from reachable r join links l on r.other = l.nwo
    ),
    families as (select nwo, min(other) as family, count(*) as family_size from reachable group by nwo)"""

USAGE_INTENSITY = f"""
    with {terms.MATCHES}, {_COMMITS_CTE},
    used as (
        select agent, nwo, count(*) as agent_commits, min(ts) as first_ts, max(ts) as last_ts,
               count(distinct ts::date) as active_days
        from (select distinct agent, nwo, event_id from matches where kind = 'commit' and ts is not null)
        join commits using (nwo, event_id) group by agent, nwo
    )
    select *, agent_commits / commits_since as agent_share
    from (select *, (select count(*) from commits c where c.nwo = u.nwo and c.ts >= u.first_ts) as commits_since
        from used u)
"""

RETENTION_COHORTS = f"""
    with {terms.MATCHES},
    active as (select distinct agent, nwo, date_trunc('month', ts)::date as month from matches where {terms.IN_PERIOD}),
    members as (
        select agent, nwo, min(month) as since,
               unnest(range(date_diff('month', min(month), date '2026-02-01') + 1))::int as month_offset
        from active group by agent, nwo
    )
    select m.agent, strftime(since, '%Y-%m') as cohort, month_offset, count(*) as cohort_size,
           count(a.nwo) as active_repos, count(a.nwo) / count(*) as retention
    from members m left join active a
        on a.agent = m.agent and a.nwo = m.nwo and date_diff('month', since, a.month) = month_offset
    group by 1, 2, 3
"""

ACTIVITY_AROUND_ADOPTION = f"""
    with {terms.EARLIEST_FIRST_USE}, {_COMMITS_CTE},
    placed as (
        select agent, nwo, floor((epoch_us(ts) - epoch_us(first_use_date)) / 604800000000)::int as week
        from earliest join commits using (nwo)
    )
    select agent, week, count(nwo) as commit_count, count(distinct nwo) as active_repos,
           count(nwo) / adopters as commits_per_adopter
    from (select agent, count(*) as adopters, unnest(range(-12, 12))::int as week from earliest group by agent)
    left join placed using (agent, week) group by agent, week, adopters
"""

FORK_FAMILIES = f"with recursive {_FORK_FAMILIES_CTES} select * from families"

FORK_ADJUSTED_ADOPTION = f"""
    with recursive {terms.MATCHES}, {_FORK_FAMILIES_CTES},
    dated as (
        select * from matches join families using (nwo) where kind = 'commit' and sets_first_use and ts is not null
    ),
    by_repo as (select agent, strftime(min(ts), '%Y-%m') as month from dated group by agent, nwo),
    by_family as (select agent, strftime(min(ts), '%Y-%m') as month from dated group by agent, family)
    select agent, month, count(*) as new_repos,
           (select count(*) from by_family f where f.agent = r.agent and f.month = r.month) as new_families
    from by_repo r group by agent, month
"""
