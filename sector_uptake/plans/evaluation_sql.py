"""DuckDB SQL equivalents of the jobs in ``evaluation``."""

from sector_uptake.plans import terms_sql as terms

_TEST_PAIRS = f"""{terms.BEST_PREDICTIONS},
    pairs as (select * from best join sector_labels using (nwo) where label_set = 'test' and true_naics is not null),
    classes as (
        select code, (select count(*) from pairs where true_naics = code) as support,
               (select count(*) from pairs where predicted_naics = code) as predicted,
               (select count(*) from pairs where true_naics = code and predicted_naics = code) as correct
        from (select true_naics as code from pairs union select predicted_naics from pairs)
    ),
    metrics as (
        select *, if(predicted = 0, 0, correct / predicted) as "precision",
               if(support = 0, 0, correct / support) as recall,
               2 * correct / (support + predicted) as f1
        from classes
    )"""

PER_SECTOR_METRICS = f"with {_TEST_PAIRS} select * from metrics"

CLASSIFIER_METRICS = f"""
    with {_TEST_PAIRS}
    select (select count(*) from pairs) as repo_count, count(*) as class_count,
           (select avg((true_naics = predicted_naics)::int) from pairs) as accuracy,
           avg(f1) as macro_f1, sum(f1 * support) / sum(support) as weighted_f1
    from metrics where support > 0
"""

SECTOR_CONFUSION = f"""
    with {_TEST_PAIRS}
    select true_naics, predicted_naics, count(*) as repo_count,
           count(*) / sum(count(*)) over (partition by true_naics) as share_of_true, avg(confidence) as mean_confidence
    from pairs group by true_naics, predicted_naics
"""

THRESHOLD_TRADEOFF = f"""
    with {terms.BEST_PREDICTIONS},
    verified as (
        select * from best join sector_labels using (nwo) where label_set = 'validation' and true_naics is not null
    )
    select threshold_pct, count(nwo) as covered, covered / nullif((select count(*) from verified), 0) as coverage,
           avg((true_naics = predicted_naics)::int) as accuracy, avg(confidence) as mean_confidence
    from (select unnest([50, 60, 70, 80, 90]) as threshold_pct) left join verified on confidence > threshold_pct / 100
    group by threshold_pct
"""

CONFIDENCE_RELIABILITY = f"""
    with {_TEST_PAIRS},
    binned as (
        select least(floor(confidence * 10), 9)::int as bin, count(*) as n, avg(confidence) as mean_confidence,
               count(*) filter (true_naics = predicted_naics) as hits,
               1.96 * sqrt(hits * (n - hits) / n + 0.9604) as reach
        from pairs group by bin
    )
    select bin, n as repo_count, mean_confidence, hits / n as accuracy,
           (hits + 1.9208 - reach) / (n + 3.8416) as accuracy_low,
           (hits + 1.9208 + reach) / (n + 3.8416) as accuracy_high
    from binned
"""

METADATA_QUALITY_EFFECT = f"""
    with {terms.BEST_PREDICTIONS}, {terms.CURRENT_REPOS}
    select coalesce({terms.strip("repo_description")} != '', false) as has_description,
           coalesce(list_count(repo_topics) > 0, false) as has_topics,
           coalesce({terms.strip("readme")} != '', false) as has_readme,
           count(*) as repo_count, avg(confidence) as mean_confidence, count(true_naics) as labelled,
           avg((true_naics = predicted_naics)::int) as accuracy
    from best join current_repos using (nwo)
    left join (select * from sector_labels where label_set != 'train') using (nwo) group by 1, 2, 3
"""

AMBIGUOUS_SECTOR_PAIRS = f"""
    with {terms.CLASS_PROBABILITIES}
    select a.code as first_code, b.code as second_code, count(*) as repo_count,
           count(*) filter (a.chance - b.chance < 0.1) as close_calls, close_calls / repo_count as close_share
    from likeliest a join chances b on a.nwo = b.nwo and b.place = 2 group by 1, 2
"""

CONFIDENCE_HISTOGRAM = f"""
    select agent, code, bin, count(*) as row_count, count(*) / sum(count(*)) over (partition by agent, code) as share
    from (select agent, predicted_naics as code, least(floor(confidence * 10), 9)::int as bin from predictions
          where predicted_naics is not null and {terms.VALID_CONFIDENCE})
    group by agent, code, bin
"""

REVIEW_FLAGS = """
    select agent, nwo, predicted_naics, if(isnan(confidence), null, confidence) as confidence,
           coalesce(confidence < 0.5, false) as needs_review
    from predictions
"""

# The population that the borderline sample is drawn from.
BORDERLINE_CANDIDATES = """
    select agent, nwo, predicted_naics, confidence from predictions
    where nwo is not null and predicted_naics is not null and confidence between 0.7 and 0.8
    qualify row_number() over (partition by agent, nwo order by confidence desc, predicted_naics) = 1
"""
