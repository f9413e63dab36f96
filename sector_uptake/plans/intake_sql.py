"""DuckDB SQL equivalents of the jobs in ``intake``."""

from sector_uptake.plans import terms_sql as terms

CONFORM_LEGACY_FIRST_USE = f"""
    with {terms.LEGACY}
    select *, strftime(first_use_date, '%Y-%m') as month,
           case when first_use_date is not null then 'ok'
                when replace(coalesce(raw_date, ''), ' ', '') = '' then 'missing' else 'unreadable' end as status
    from legacy
"""

VALIDATE_PREDICTIONS = """
    select agent, nwo, predicted_naics,
           nwo is null or not regexp_full_match(nwo, '[A-Za-z0-9._-]+/[A-Za-z0-9._-]+') as bad_name,
           predicted_naics is null or predicted_naics not in (select sector from sector_codes) as bad_code,
           coalesce(isnan(confidence) or confidence < 0 or confidence > 1, false) as bad_confidence,
           count(nwo) over (partition by agent, nwo) > 1 as repeated_key
    from predictions qualify bad_name or bad_code or bad_confidence or repeated_key
"""

LAND_EVENTS = f"""
    with {terms.EVENT_ROWS}
    select kind, nwo, event_id, ts, strftime(ts, '%Y-%m') as month, author, title,
           coalesce(message, description) as body,
           count(distinct collected_at) over event as fetches, min(collected_at) over event as first_collected_at
    from event_rows window event as (partition by kind, nwo, event_id)
    qualify row_number() over (event order by collected_at desc) = 1
"""
