"""DuckDB SQL reference queries for the jobs in ``adoption``."""

from sector_uptake.plans import terms_sql as terms
from sector_uptake.sources.naics import SECTORS

ADOPTIONS = f"with {terms.ADOPTIONS} select agent, nwo, first_use_date, month, code from adoptions"

JOIN_COVERAGE = f"""
    with {terms.ADOPTIONS}
    select agent,
           (select count(*) from first_use f where f.agent = a.agent) as first_use_rows,
           (select count(*) from predictions p where p.agent = a.agent) as prediction_rows,
           (select count(*) from adoptions m where m.agent = a.agent) as merged_rows,
           (select count(*) from first_use f anti join predictions p
                on f.agent = p.agent
                and f.nwo is not distinct from p.nwo where f.agent = a.agent) as unmatched_first_use,
           (select count(*) from predictions p anti join first_use f
                on f.agent = p.agent
                and f.nwo is not distinct from p.nwo where p.agent = a.agent) as unmatched_predictions,
           (select min(month) from adoptions m where m.agent = a.agent) as first_month,
           (select max(month) from adoptions m where m.agent = a.agent) as last_month
    from (select agent from first_use union select agent from predictions) a
"""

CUMULATIVE_BY_INDUSTRY = f"with {terms.ADOPTIONS}, {terms.SERIES} select * from series"

_SECTOR_COLUMNS = ", ".join(
    f"count(*) filter (code = '{code}') as s_{code.replace('-', '_')}"
    for code, *_ in SECTORS
)
MONTH_INDUSTRY_PIVOT = f"""
    with {terms.ADOPTIONS}
    select agent, month, {_SECTOR_COLUMNS}, count(*) filter (code not in (select sector from sector_codes)) as unlisted
    from kept group by agent, month
"""

INDUSTRY_TOTALS = f"""
    with {terms.ADOPTIONS}
    select 'agent_code' as level, agent, code, count(*) as repo_count from kept group by agent, code
    union all select 'agent', agent, '(all)', count(*) from kept group by agent
    union all select 'code', '(all)', code, count(*) from kept group by code
    union all select 'total', '(all)', '(all)', count(*) from kept
"""

TOP_INDUSTRIES = f"""
    with {terms.ADOPTIONS}, {terms.SERIES}
    select agent, rank, code, coalesce(chart_label, 'Unknown') as label, total as repo_count,
           sum(total) over (partition by agent)::bigint as agent_total
    from ranks left join sector_codes using (code) qualify rank <= 5
"""

RECENT_MONTHS = f"""
    with {terms.ADOPTIONS}
    select agent, month, row_number() over (partition by agent order by month desc)::int as recency,
           count(*) as new_repos, sum(count(*)) over (partition by agent order by month)::bigint as cumulative_repos
    from adoptions where month is not null group by agent, month qualify recency <= 12
"""
