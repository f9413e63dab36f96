"""DuckDB SQL reference queries for the jobs in ``audits``."""

from sector_uptake.plans import terms_sql as terms

DETECTION_PRECISION = f"""
    with {terms.VERDICTS}
    select agent, count(*) as audited, count(verdict) as judged, count(*) filter (verdict) as confirmed_count,
           confirmed_count / nullif(judged, 0) as "precision"
    from verdicts group by agent
"""

AUDIT_AGREEMENT = """
    with judged as (
        select agent, list(confirmed order by audit_id) as said from detection_audits where confirmed is not null
        group by agent, kind, nwo, event_id having count(*) > 1
    ),
    cells as (
        select agent, count(*) as n, count(*) filter (said[1] and said[-1]) as yy,
               count(*) filter (said[1] > said[-1]) as yn,
               count(*) filter (said[1] < said[-1]) as ny, n - yy - yn - ny as nn
        from judged group by agent
    )
    select agent, n as judged_twice, yn as withdrawn, ny as reinstated, (yy + nn) / n as agreement,
           2 * (yy * nn - yn * ny) / nullif((yy + yn) * (yn + nn) + (yy + ny) * (ny + nn), 0) as kappa
    from cells
"""

RULE_YIELD = f"""
    with {terms.MATCHES}, {terms.VERDICTS},
    finds as (
        select *, count(*) over (partition by agent, kind, nwo, event_id) as rules
        from (select distinct rule_id, agent, kind, nwo, event_id from matches)
        left join verdicts using (agent, kind, nwo, event_id)
    )
    select rule_id, agent, count(nwo) as detections, count(distinct nwo) as repo_count,
           count(*) filter (rules = 1) as sole_detections, count(verdict) as judged, avg(verdict::int) as "precision"
    from detection_rules left join finds using (rule_id, agent) group by rule_id, agent
"""

_PADDING = "' ' || chr(9) || chr(13)"
UNKNOWN_COAUTHOR_TRAILERS = f"""
    with lines as (
        select nwo, event_id, collected_at,
               trim({terms.ascii_lower("unnest(string_split(message, chr(10)))")}, {_PADDING}) as line
        from repo_commits
    )
    select trim(substr(line, 16), {_PADDING}) as coauthor, count(distinct (nwo, event_id)) as commit_count,
           count(distinct nwo) as repo_count, min(collected_at) as first_seen
    from lines anti join detection_rules on field = 'message' and contains(line, {terms.ascii_lower("pattern")})
    where starts_with(line, 'co-authored-by:') and coauthor != '' group by coauthor
"""

MISSED_ADOPTER_ESTIMATE = f"""
    with {terms.MATCHES}
    select agent, count(by_rules) as detected, count(by_delivery) as delivered,
           count(*) filter (by_rules and by_delivery) as in_both,
           detected * delivered / nullif(in_both, 0) as estimated_total,
           (delivered - in_both) / nullif(delivered, 0) as miss_rate
    from (select distinct agent, nwo, true as by_rules from matches)
    full join (select distinct agent, nwo, true as by_delivery from first_use where nwo is not null) using (agent, nwo)
    group by agent
"""

# The population that is sampled for audits and scored by the false-detection model.
DETECTIONS_WITH_VERDICTS = f"""
    with {terms.MATCHES}, {terms.VERDICTS}
    select * from detections left join verdicts using (agent, kind, nwo, event_id)
"""

AUDIT_ADJUSTED_ADOPTION = f"""
    with {terms.MATCHES}, {terms.VERDICTS},
    dated as (
        select agent, strftime(min(ts), '%Y-%m') as month,
               row_number() over (partition by agent, nwo order by min(ts)) as place
        from matches where sets_first_use and ts is not null group by agent, kind, nwo, event_id
    ),
    monthly as (
        select agent, month, precision, count(*) filter (place = 1) as new_repos,
               sum(precision * pow(1 - precision, place - 1)) as expected_new_repos
        from dated left join (select agent, avg(verdict::int) as precision from verdicts group by all) using (agent)
        group by all
    )
    select *, sum(expected_new_repos) over (partition by agent order by month) as expected_cumulative from monthly
"""

# The events that ``unattributed_use_estimate`` scores, without the predicted probability.
DISTINCT_EVENTS = f"""
    with {terms.MATCHES}
    select kind, event_id, strftime(min(ts), '%Y-%m') as month,
           (kind, event_id) in (select (kind, event_id) from matches) as attributed
    from event_rows group by kind, event_id
"""
