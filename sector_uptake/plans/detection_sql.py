"""DuckDB SQL reference queries for the jobs in ``detection``."""

from sector_uptake.plans import terms_sql as terms

FIRST_USE_JOB = f"with {terms.STUDY_FIRST_USE} select * from study_first_use"

COLLECTION_SCOPE = f"""
    with {terms.EVENT_ROWS}, {terms.CURRENT_REPOS}
    select kind,
           case when r.nwo is null then 'unknown_repo' when is_public is not true then 'not_public'
                when ts is null then 'undated' when {terms.IN_PERIOD} then 'kept'
                when year(ts) < 2025 then 'before' else 'after' end as outcome,
           count(*) as row_count, count(distinct e.nwo) as repo_count
    from event_rows e left join current_repos r on e.nwo = r.nwo group by 1, 2
"""

_DETECTION_SELECT_LIST = """agent, nwo, event_id, min(ts) as ts, array_to_string(list_sort(list(distinct signal)), ',') as signals,
           bool_or(sets_first_use) as sets_first_use"""

DETECT_COMMITS = f"with {terms.MATCHES} select {_DETECTION_SELECT_LIST} from matches where kind = 'commit' group by 1, 2, 3"

DETECT_PULL_REQUESTS = f"""
    with {terms.MATCHES}
    select {_DETECTION_SELECT_LIST}, bool_or(collected_at = latest) as still_present
    from matches join (select nwo, event_id, max(collected_at) as latest from pull_requests group by all)
    using (nwo, event_id)
    where kind = 'pull' group by 1, 2, 3
"""

ADOPTING_REPOS = f"""
    with {terms.MATCHES}, {terms.CURRENT_REPOS}
    select nwo, repo_description, language, created_at, stars, array_to_string(list_sort(found), ',') as agents
    from current_repos join (select nwo, list(distinct agent) as found from matches group by nwo) using (nwo)
    where is_public
"""

DETECTION_VOLUME = f"""
    with {terms.MATCHES}
    select coalesce(agent, '(all)') as agent, count(distinct (nwo, event_id)) filter (kind = 'commit') as commit_count,
           count(distinct (nwo, event_id)) filter (kind = 'pull') as pull_count, count(distinct nwo) as repo_count
    from matches group by rollup (matches.agent)
"""

# The exact counts that the two approximate jobs estimate.
EXACT_UNIQUE_REPOS = f"""
    with {terms.MATCHES},
    active as (
        select distinct unnest([agent, '(all)']) as agent, strftime(ts, '%Y-%m') as month, nwo
        from matches where ts is not null
    )
    select agent, month, count(*) as active_repos,
           (select count(distinct nwo) from active e where e.agent = a.agent and e.month <= a.month) as cumulative_repos
    from active a group by agent, month
"""

EXACT_ROWS_PER_REPO = f"""
    with {terms.MATCHES}
    select agent, nwo, count(distinct row_id) as repo_rows,
           sum(repo_rows) over (partition by agent)::bigint as agent_rows
    from matches where kind = 'commit' group by agent, nwo
"""
