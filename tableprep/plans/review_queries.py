"""The review preparation jobs, each a function of (spark, data folder).

Every job reads the Parquet tables under the given folder. Jobs whose
results are meant to be kept (lookups, encoded or balanced tables, folds,
reports, quarantine lists, merged tables) write them into a fresh run folder
under the session's checkpoint folder and return what they wrote, read back;
the others return a lazy DataFrame. Nothing is collected to the driver
except one-row statistics. The constants below are the parameters the
preparation tasks use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.expr import RATING_COLUMNS, TEXT_COLUMNS, rating
from tableprep.operators import cleaning, encoding, rating_model, sampling, summary, text, upsert
from tableprep.plans import jobs
from tableprep.sources import csv_files, export_files, tables
from tableprep.workspace import new_run_dir

KEY = "id"
CLASS = "company"
SUMMARY = "summary"
RATING = "overall_ratings"
DATES = "dates"
# Reviews dated on or after this day are recent; older and undated ones are noise.
CUTOFF = dt.date(2017, 1, 1)
SEED = 42
FOLDS = 5
SLICE_START = 150
SLICE_ROWS = 1000
TERM = "work"
# The four rating columns of the per-company pivot table.
PIVOT_RATINGS = ("overall_ratings", "work_balance_stars", "culture_values_stars", "career_opportunities_stars")
SAMPLE_FRACTION = 0.01
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
TOP_WORDS = 10
HEAVY_HITTERS = 100
SEARCH_RESULTS = 10


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.reviews(spark, data_dir)


# Lookups and encoding


def _run_dir(spark: SparkSession, name: str) -> str:
    return new_run_dir(spark, name)


def company_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct company value with a consecutive code (code-point order, NULL last), written as one CSV."""
    lookup = encoding.lookup_table(_reviews(spark, data_dir), CLASS)
    return jobs.write_csv(lookup, f"{_run_dir(spark, 'company_lookup')}/lookup", single_file=True)


def encode_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table with ``company`` replaced by its lookup code; writes the lookup and the encoded table."""
    df = _reviews(spark, data_dir)
    out = _run_dir(spark, "encode_company")
    lookup = jobs.write_csv(encoding.lookup_table(df, CLASS), f"{out}/lookup", single_file=True)
    return jobs.write_csv(encoding.dictionary_encode(df, CLASS, lookup), f"{out}/reviews")


def decode_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded reviews decoded back through the lookup; equals the input."""
    df = _reviews(spark, data_dir)
    lookup = encoding.lookup_table(df, CLASS)
    return encoding.dictionary_decode(encoding.dictionary_encode(df, CLASS, lookup), CLASS, lookup)


def extend_company_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup of older (or undated) reviews, extended with companies seen since."""
    df = _reviews(spark, data_dir)
    table = f"{_run_dir(spark, 'extend_company_lookup')}/lookup"
    older = df.where(~F.coalesce(cleaning.since_date(DATES, CUTOFF), F.lit(False)))
    old = jobs.write_table(encoding.lookup_table(older, CLASS), table)
    encoding.new_codes(old, df, CLASS).write.mode("append").parquet(table)
    return spark.read.parquet(table)


def job_title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup of the near-unique job titles, numbered without a single-task window, written as CSV."""
    lookup = encoding.lookup_table(_reviews(spark, data_dir), "job_title")
    return jobs.write_csv(lookup, f"{_run_dir(spark, 'job_title_lookup')}/lookup")


# Class statistics


def company_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per exact company value (NULL included), largest first, ties by value."""
    return summary.class_counts(_reviews(spark, data_dir), CLASS)


def class_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The majority and the minority company with their review counts."""
    return summary.class_extremes(_reviews(spark, data_dir), CLASS)


def balance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: rows, rows oversampling adds, full copies, extra fraction and the share undersampling keeps."""
    return summary.balance_plan(_reviews(spark, data_dir), CLASS)


def company_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's share of all reviews, written as one CSV file."""
    probs = summary.class_probabilities(_reviews(spark, data_dir), CLASS)
    return jobs.write_csv(probs, f"{_run_dir(spark, 'company_probabilities')}/probabilities", single_file=True)


def company_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: reviews, share of all reviews and mean overall rating."""
    return summary.class_report(_reviews(spark, data_dir), CLASS, RATING)


def company_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean overall, work-balance, culture and career ratings per company, written as one CSV file."""
    means = summary.group_means(_reviews(spark, data_dir), CLASS, PIVOT_RATINGS)
    return jobs.write_csv(means, f"{_run_dir(spark, 'company_rating_means')}/pivot", single_file=True)


def rating_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the present overall ratings."""
    return summary.column_mean(_reviews(spark, data_dir), RATING)


def rating_bin_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and share of all reviews per overall-rating bin (1 to 5, NULL when missing)."""
    return summary.binned_probabilities(_reviews(spark, data_dir), RATING)


def rating_histogram_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per company and overall-rating bin."""
    return summary.binned_histogram(_reviews(spark, data_dir), CLASS, RATING)


def monthly_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per company and first day of the review month; undated reviews left out."""
    return summary.monthly_counts(_reviews(spark, data_dir), CLASS, DATES)


def yearly_company_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean overall rating per company and review year; undated reviews left out."""
    return summary.yearly_means(_reviews(spark, data_dir), CLASS, DATES, RATING)


# Row transforms


def discretize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with the overall rating replaced by its bin (edges 1, 2, 3, 4), written as CSV."""
    binned = encoding.discretize(_reviews(spark, data_dir), RATING)
    return jobs.write_csv(binned, f"{_run_dir(spark, 'discretize_ratings')}/discretized")


def discretize_coded_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with the overall rating binned by the coded edges 1, 2, 3 and 14."""
    return encoding.discretize(_reviews(spark, data_dir), RATING, encoding.CODED_RATING_EDGES)


def normalize_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with the overall rating replaced by ``value`` = rating / 5, written as CSV in parallel parts."""
    scaled = encoding.normalize(_reviews(spark, data_dir), RATING)
    return jobs.write_csv(scaled, f"{_run_dir(spark, 'normalize_rating')}/normalized")


def normalize_all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with all six ratings scaled to 0..1 by dividing by 5."""
    return encoding.normalize_in_place(_reviews(spark, data_dir), RATING_COLUMNS)


def fill_missing_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing overall ratings filled with the mean; writes the mean as a report and the filled table."""
    df = _reviews(spark, data_dir)
    out = _run_dir(spark, "fill_missing_rating")
    jobs.write_csv(summary.column_mean(df, RATING), f"{out}/mean", single_file=True)
    return jobs.write_csv(cleaning.fill_missing_mean(df, [RATING]), f"{out}/fill_missing")


def fill_missing_all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with missing values in all six ratings filled by each column's mean."""
    return cleaning.fill_missing_mean(_reviews(spark, data_dir), RATING_COLUMNS)


def typed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with ratings as doubles, the date as a DATE and the helpful count as a bigint."""
    return cleaning.typed_columns(_reviews(spark, data_dir), RATING_COLUMNS, DATES, "helpful_count")


def remove_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews dated on or after the cutoff; writes how many were removed and the kept rows."""
    df = _reviews(spark, data_dir)
    out = _run_dir(spark, "remove_noise")
    jobs.write_csv(cleaning.filter_audit(df, cleaning.since_date(DATES, CUTOFF)), f"{out}/removed", single_file=True)
    return jobs.write_csv(cleaning.filter_since_date(df, DATES, CUTOFF), f"{out}/without_noise")


def date_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reviews the date filter keeps and removes."""
    return cleaning.filter_audit(_reviews(spark, data_dir), cleaning.since_date(DATES, CUTOFF))


def undated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw date text that does not parse, with its count."""
    return cleaning.undated_values(_reviews(spark, data_dir), DATES)


def quarantine_bad_ratings(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Rating cells that are neither missing nor numbers, written as a quarantine table.

    With ``strict=True`` the job fails when any cell is listed.
    """
    path = f"{_run_dir(spark, 'quarantine_bad_ratings')}/quarantine"
    return jobs.quarantine_ratings(_reviews(spark, data_dir), KEY, RATING_COLUMNS, path, strict)


# Slices, folds and sampling


def review_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 1000 reviews by id among those with id at least 150."""
    return sampling.key_slice(_reviews(spark, data_dir), KEY, SLICE_START, SLICE_ROWS)


def kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews cut into five equal, disjoint folds by id order, written partitioned by fold."""
    folds = sampling.kfold_split(_reviews(spark, data_dir), KEY, FOLDS)
    return jobs.write_csv(folds, f"{_run_dir(spark, 'kfold_split')}/folds", partition_by=["fold"])


def fold_company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per fold and company."""
    folds = sampling.kfold_split(_reviews(spark, data_dir), KEY, FOLDS)
    return folds.groupBy("fold", CLASS).agg(F.count(F.lit(1)).alias("n"))


def oversample_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversampled reviews; writes class counts before and after and the result as CSV."""
    df = _reviews(spark, data_dir)
    out = _run_dir(spark, "oversample_companies")
    jobs.write_csv(summary.class_counts(df, CLASS), f"{out}/counts_before", single_file=True)
    balanced = sampling.oversample(df, CLASS, [KEY], SEED)
    jobs.write_csv(summary.class_counts(balanced, CLASS), f"{out}/counts_after", single_file=True)
    return jobs.write_csv(balanced, f"{out}/oversampled", **csv_files.COMPRESSED)


def undersample_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersampled reviews; writes class counts after sampling and the result as CSV."""
    df = _reviews(spark, data_dir)
    out = _run_dir(spark, "undersample_companies")
    balanced = sampling.undersample(df, CLASS, [KEY], SEED)
    jobs.write_csv(summary.class_counts(balanced, CLASS), f"{out}/counts_after", single_file=True)
    return jobs.write_csv(balanced, f"{out}/undersampled")


def oversample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews repeated so every company has exactly as many rows as the largest."""
    return sampling.oversample(_reviews(spark, data_dir), CLASS, [KEY], SEED, exact=True)


def undersample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly as many reviews of every company as the smallest company has."""
    return sampling.undersample(_reviews(spark, data_dir), CLASS, [KEY], SEED, exact=True)


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded Bernoulli sample of about 1% of the reviews."""
    return sampling.bernoulli_sample(_reviews(spark, data_dir), SAMPLE_FRACTION, SEED, [KEY])


def balanced_training_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fold f, the other folds oversampled to equal class sizes, tagged ``train_fold``."""
    df = _reviews(spark, data_dir)
    folds = sampling.kfold_split(df, KEY, FOLDS)
    train = sampling.with_train_folds(folds, "fold", FOLDS)
    balanced = sampling.oversample_within(train, "train_fold", CLASS, [KEY], SEED).select(*df.columns, "train_fold")
    path = f"{_run_dir(spark, 'balanced_training_folds')}/train"
    return jobs.write_table_partitioned(balanced, path, "train_fold", range(FOLDS))


def prepare_balanced_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent reviews, ratings filled, companies encoded, classes balanced exactly, five folds."""
    df = _reviews(spark, data_dir)
    out = _run_dir(spark, "prepare_balanced_folds")
    recent = cleaning.filter_since_date(df, DATES, CUTOFF)
    filled = cleaning.fill_missing_mean(recent, [RATING])
    lookup = jobs.write_csv(encoding.lookup_table(filled, CLASS), f"{out}/lookup", single_file=True)
    encoded = encoding.dictionary_encode(filled, CLASS, lookup)
    balanced = sampling.undersample(encoded, CLASS, [KEY], SEED, exact=True)
    folds = sampling.kfold_split(balanced, KEY, FOLDS)
    return jobs.write_table_partitioned(folds, f"{out}/folds", "fold")


# Text


def token_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (word, id) row per non-empty summary token occurrence."""
    return text.token_postings(_reviews(spark, data_dir), KEY, SUMMARY)


def text_field_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (word, id, field) row per token occurrence in summary, pros, cons and advice."""
    return text.field_postings(_reviews(spark, data_dir), KEY, TEXT_COLUMNS)


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each summary word with the ids of its occurrences, ascending, written as CSV."""
    index = text.inverted_index(_reviews(spark, data_dir), KEY, SUMMARY)
    return jobs.write_csv(index, f"{_run_dir(spark, 'inverted_index')}/inverted_index")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and reviews per summary word."""
    return text.word_counts(_reviews(spark, data_dir), SUMMARY)


def word_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per summary word and its unsmoothed idf."""
    return text.word_idf(_reviews(spark, data_dir), SUMMARY)


def tf_idf_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of ``work`` per review; writes the (N, df, idf) report and the scores."""
    scores, stats = text.term_tf_idf(_reviews(spark, data_dir), KEY, SUMMARY, TERM)
    out = _run_dir(spark, "tf_idf_work")
    jobs.write_csv(stats, f"{out}/idf", single_file=True)
    return jobs.write_csv(scores, f"{out}/tf_idf")


def tf_idf_padded_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of work where a summary counts only if it holds ' work ' with spaces around."""
    scores, _ = text.term_tf_idf(_reviews(spark, data_dir), KEY, SUMMARY, TERM, match="padded")
    return scores


def attach_work_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews without their summary, joined on id to their TF-IDF score of work."""
    df = _reviews(spark, data_dir)
    scores, _ = text.term_tf_idf(df, KEY, SUMMARY, TERM)
    return encoding.attach_by_key(df, scores, KEY, drop=[SUMMARY])


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and idf of every listed query term over summaries."""
    return text.term_stats(_reviews(spark, data_dir), SUMMARY, tables.query_terms(spark, data_dir))


def term_tf_idf_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every listed query term in every summary containing it."""
    return text.term_tf_idf_many(_reviews(spark, data_dir), KEY, SUMMARY, tables.query_terms(spark, data_dir))


def tf_idf_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every distinct word in every summary."""
    return text.tf_idf_matrix(_reviews(spark, data_dir), KEY, SUMMARY)


def top_words_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent summary words of each company."""
    return text.top_words(_reviews(spark, data_dir), CLASS, SUMMARY, TOP_WORDS)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct summary words (HyperLogLog sketch)."""
    return text.distinct_words_estimate(_reviews(spark, data_dir), SUMMARY)


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent summary words with their counts."""
    return text.heavy_hitters(_reviews(spark, data_dir), SUMMARY, HEAVY_HITTERS)


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the present overall ratings (rank error under 1e-4 of the count)."""
    df = _reviews(spark, data_dir)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = df.agg(F.percentile_approx(rating(RATING), qs, 10000).alias("_v"))
    values = F.coalesce(F.col("_v"), F.array_repeat(F.lit(None).cast("double"), len(QUANTILES)))
    return est.select(F.inline(F.arrays_zip(qs.alias("q"), values.alias("value"))))


# Files


def export_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review table as CSV in parallel parts, then read the files back."""
    df = _reviews(spark, data_dir)
    path = new_run_dir(spark, "export_reviews_csv")
    csv_files.csv_sink_quoted(df, path)
    return csv_files.csv_scan(spark, path, schema=df.schema)


def strip_doubled_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines without doubled quotes; also written as text, one folder per export file."""
    cleaned = export_files.strip_doubled_quotes(tables.export_lines(spark, data_dir)).select("file", "line_no", "value")
    jobs.write_lines_per_file(cleaned, f"{_run_dir(spark, 'strip_doubled_quotes')}/lines")
    return cleaned


def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: whether its header is the expected one, and its line count."""
    return export_files.header_check(tables.export_lines(spark, data_dir))


def csv_scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid export records loaded into a review table (headers checked, invalid records quarantined)."""
    out = jobs.ingest_exports(tables.export_lines(spark, data_dir), _run_dir(spark, "csv_scan_reviews"))
    return out["reviews"].select("file", "line_no", *export_files.REVIEW_COLUMNS)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records that cannot be loaded as they stand, written as a quarantine table."""
    records = export_files.quarantine(tables.export_lines(spark, data_dir))
    return jobs.write_table(records, f"{_run_dir(spark, 'quarantine_bad_records')}/quarantine")


def upsert_review_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export files merged into a new review table, newest export winning per id."""
    return jobs.merge_exports(tables.export_lines(spark, data_dir), f"{_run_dir(spark, 'upsert_review_exports')}/reviews")


def merge_exports_into_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export files merged into a copy of the review table, newer records replacing rows."""
    root = f"{_run_dir(spark, 'merge_exports_into_reviews')}/reviews"
    return jobs.merge_exports(tables.export_lines(spark, data_dir), root, initial=_reviews(spark, data_dir))


# Preparation and analysis


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis-ready review table: one row per review, typed, one spelling per company; written as a table."""
    clean = cleaning.clean_table(_reviews(spark, data_dir), KEY, RATING_COLUMNS, DATES, "helpful_count", CLASS)
    return jobs.write_table(clean, f"{_run_dir(spark, 'clean_reviews')}/reviews")


def profile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, distinct and most frequent values of every column of the raw review table."""
    return summary.profile(_reviews(spark, data_dir))


def search_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten reviews whose summaries match each listed query best."""
    return text.search(_reviews(spark, data_dir), KEY, SUMMARY, tables.query_terms(spark, data_dir), k=SEARCH_RESULTS)


def cross_validate_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the five other ratings predict the overall one, per fold, on seen and on unseen reviews."""
    folds = sampling.kfold_split(_reviews(spark, data_dir), KEY, FOLDS)
    return rating_model.cross_validate(folds, RATING, [c for c in RATING_COLUMNS if c != RATING], FOLDS)


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each exported review and when it was current, written as a table."""
    records = export_files.scan_reviews_with_time(tables.export_lines(spark, data_dir))
    history = upsert.version_history(records, KEY, "exported_at", ["file", "line_no"], export_files.REVIEW_COLUMNS)
    return jobs.write_table(history, f"{_run_dir(spark, 'review_history')}/history")
