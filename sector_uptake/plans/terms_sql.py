"""Shared DuckDB CTEs and expressions for the reference queries in the ``*_sql`` modules.

The queries define each job's expected result, favoring clarity over scalability. Tests run them on the
same input tables and compare results. They require views named after the tables and the UTC time zone.
"""

ADOPTIONS = """
    adoptions as (
        select f.agent, f.nwo, f.first_use_date, strftime(f.first_use_date, '%Y-%m') as month,
               p.predicted_naics as code, if(isnan(p.confidence), null, p.confidence) as confidence
        from first_use f join predictions p on f.agent = p.agent and f.nwo is not distinct from p.nwo
    ),
    kept as (select * from adoptions where month is not null and code is not null)"""

# Requires a `kept` relation with agent, month and code columns.
SERIES = """
    ranks as (
        select agent, code, count(*) as total,
               row_number() over (partition by agent order by count(*) desc, code)::int as rank
        from kept group by agent, code
    ),
    series as (
        select agent, month, code, coalesce(n, 0) as new_repos,
               sum(coalesce(n, 0)) over (partition by agent, code order by month)::bigint as cumulative_repos, rank
        from (select distinct agent, month from kept) join ranks using (agent)
        left join (select agent, month, code, count(*) as n from kept group by all) using (agent, month, code)
    )"""

EARLIEST_FIRST_USE = """
    earliest as (
        select agent, nwo, min(first_use_date) as first_use_date from first_use
        where nwo is not null and first_use_date is not null group by all
    )"""

CURRENT_REPOS = """
    current_repos as (
        select * from repos qualify row_number() over (partition by nwo order by collected_at desc) = 1
    )"""

IN_PERIOD = "ts >= timestamptz '2025-01-01 00:00:00+00' and ts < timestamptz '2026-03-01 00:00:00+00'"
WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


EVENT_ROWS = """
    event_rows as (
        select 'commit' as kind, * from repo_commits union all by name select 'pull' as kind, * from pull_requests
    )"""

MATCHES = f"""{EVENT_ROWS},
    tested as (
        select e.row_id, e.kind, e.nwo, e.event_id, e.ts, e.collected_at, e.author,
               r.rule_id, r.agent, r.signal, r.sets_first_use, r.match_type, {ascii_lower("r.pattern")} as wanted,
               case r.field when 'message' then e.message when 'author' then e.author when 'title' then e.title
                            when 'description' then e.description else e.head_branch end as found
        from (select row_number() over () as row_id, * from event_rows) e join detection_rules r using (kind)
    ),
    matches as (
        select * exclude (match_type, wanted, found) from tested
        where case match_type when 'contains' then contains({ascii_lower("found")}, wanted)
                              when 'prefix' then starts_with({ascii_lower("found")}, wanted)
                              else {ascii_lower("found")} = wanted end
    ),
    detections as (select distinct agent, kind, nwo, event_id from matches)"""

STUDY_FIRST_USE = f"""{MATCHES}, {CURRENT_REPOS},
    study_first_use as (
        select agent, nwo, min(ts) as first_use_date from matches
        where sets_first_use and {IN_PERIOD} and nwo in (select nwo from current_repos where is_public) group by all
    )"""

VERDICTS = """
    verdicts as (
        select agent, kind, nwo, event_id, arg_max(confirmed, audit_id) filter (confirmed is not null) as verdict
        from detection_audits group by all
    )"""

# Check NaN explicitly: DuckDB can optimize away a range filter based on Parquet statistics, which ignore NaN.
VALID_CONFIDENCE = "confidence between 0 and 1 and not isnan(confidence)"

BEST_PREDICTIONS = f"""
    best as (
        select nwo, predicted_naics, confidence from predictions
        where nwo is not null and predicted_naics is not null and {VALID_CONFIDENCE}
        qualify row_number() over (partition by nwo order by confidence desc, predicted_naics) = 1
    )"""

CLASS_PROBABILITIES = """
    class_logits as (
        select nwo, code, class_index, logits[class_index + 1] as logit, list_max(logits) as top
        from sector_scores join sector_codes on class_index < len(logits)
        where len(logits) = 20 and len([x for x in logits if isfinite(x)]) = 20
    ),
    chances as (
        select nwo, code, exp(logit - top) / sum(exp(logit - top)) over (partition by nwo) as chance,
               row_number() over (partition by nwo order by logit desc, class_index) as place
        from class_logits
    ),
    likeliest as (select nwo, code, chance from chances where place = 1)"""

LEGACY = r"""
    legacy_parts as (
        select agent, repo_nwo as nwo, first_claude_commit as raw_date,
               regexp_extract(
                   first_claude_commit,
                   '^ *(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                   || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)? *$',
                   ['day', 'clock', 'sign', 'hours', 'minutes']) as part
        from legacy_first_use
    ),
    legacy as (
        select agent, nwo, raw_date,
               (try_cast(part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00:00') as timestamp)
                - to_minutes(if(part.sign = '-', -1, 1)
                             * coalesce(try_cast(part.hours as int) * 60 + try_cast(part.minutes as int), 0))
               )::timestamptz as first_use_date
        from legacy_parts
    )"""
