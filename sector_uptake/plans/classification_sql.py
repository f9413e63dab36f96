"""DuckDB SQL reference queries for the jobs in ``classification``."""

from sector_uptake.plans import terms_sql as terms

CLASSIFIER_TEXT = f"""
    with {terms.CURRENT_REPOS},
    split as (
        select *, [w for w in regexp_split_to_array(coalesce(readme, ''), '{terms.WHITE_SPACE}+') if w != ''] as words
        from current_repos
    )
    select nwo,
           coalesce(array_to_string(
               [p for p in list_concat([repo_description], repo_topics, words[1:512]) if p != ''], ' '), '') as text,
           least(len(words), 512)::int as readme_tokens, len(words) > 512 as truncated
    from split
"""

SCORES_TO_PREDICTIONS = f"""
    with {terms.CLASS_PROBABILITIES}
    select nwo, code as predicted_naics, chance as confidence from likeliest
"""
