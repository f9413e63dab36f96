"""DuckDB reference queries for the results of the ``reports`` jobs."""

from sector_uptake.plans import terms_sql as terms

_BREAKDOWN = f"""{terms.ADOPTIONS},
    breakdown as (
        select agent, code, row_number() over (partition by agent order by n desc, code)::int as rank,
               coalesce(report_label, 'Unknown') as industry, n as repo_count,
               n / sum(n) over (partition by agent) * 100 as share_pct, printf('%.1f%%', share_pct) as percentage
        from (select agent, code, count(*) as n from adoptions where code is not null group by all)
        left join sector_codes using (code)
    )"""

INDUSTRY_BREAKDOWN_REPORT = f"with {_BREAKDOWN} select * from breakdown"

SUMMARY_REPORTS_JOB = f"""
    with {_BREAKDOWN}
    select agent, display_name,
           (select count(*) from predictions p where p.agent = agents.agent) as prediction_rows,
           (select count(*) from first_use f where f.agent = agents.agent) as first_use_rows,
           merged_rows, date_range, code || ' (' || left(industry, 20) || '...)' as top_industry,
           percentage as top_industry_pct
    from agents join breakdown using (agent)
    join (select agent, count(*) as merged_rows, min(month) || ' to ' || max(month) as date_range
          from adoptions group by agent) using (agent)
    where rank = 1 and date_range is not null
"""

MONTHLY_ADOPTION_REPORT = f"""
    with {terms.ADOPTIONS}
    select agent, month, count(*) as new_repos,
           sum(count(*)) over (partition by agent order by month)::bigint as cumulative_repos
    from adoptions where month is not null group by agent, month
"""

CONFIDENCE_STATS_REPORT = """
    select agent, avg(confidence) as mean_confidence, median(confidence) as median_confidence,
           stddev_samp(confidence) as std_confidence, min(confidence) as min_confidence,
           max(confidence) as max_confidence, count(*) filter (confidence > 0.9) as above_90,
           count(*) filter (confidence > 0.8) as above_80, count(*) filter (confidence > 0.7) as above_70
    from predictions where not isnan(confidence) group by agent
"""
