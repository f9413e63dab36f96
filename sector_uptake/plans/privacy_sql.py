"""DuckDB SQL equivalents of the jobs in ``privacy``."""

from sector_uptake.plans.terms_sql import ADOPTIONS, CURRENT_REPOS, ascii_lower

_NORMALIZED_NAME = ascii_lower("trim(nwo, ' ')")

PRIVATE_REPO_PURGE_JOB = f"""
    with {ADOPTIONS}, {CURRENT_REPOS},
    private as (select {_NORMALIZED_NAME} from current_repos where not is_public),
    held as (
        select 'repo_commits' as source, strftime(collected_at, '%Y-%m') as part, nwo from repo_commits
        union all select 'pull_requests', strftime(collected_at, '%Y-%m'), nwo from pull_requests
        union all select 'first_use', agent, nwo from first_use
        union all select 'predictions', agent, nwo from predictions
        union all select 'series', agent, nwo from kept semi join agents using (agent)
    )
    select source, part, count(*) as count_before,
           count(*) filter (({_NORMALIZED_NAME} in (from private)) is not true) as count_after
    from held group by all
"""
