"""Entry points that run the cost-per-order (CPO) analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.layers.silver import read_silver
from touchledger.pricing import bidding, distribution


def cpo_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, range and exact quartiles of CPO."""
    return distribution.statistics(read_silver(spark, data_dir))


def cpo_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 100-bin histogram of CPO values below 0.6."""
    return distribution.histogram(read_silver(spark, data_dir))


def cpo_by_row_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CPO between rows where it is an actual cost and rows where it is an estimate."""
    return distribution.by_row_type(read_silver(spark, data_dir))


def cpo_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize CPO and cost by impression outcome: conversion, click or neither."""
    return distribution.by_outcome(read_silver(spark, data_dir))


def cpo_variability_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 campaigns by CPO standard deviation and the implied bidding granularity."""
    return distribution.variability(read_silver(spark, data_dir))


def outcome_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate prices with clicks, conversions and attributions."""
    return bidding.correlations(read_silver(spark, data_dir))


def cpa_vs_cpo_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted CPO with the actual cost per acquisition."""
    return bidding.bidding_gap(read_silver(spark, data_dir))


def cpo_ranking_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of CPO and cost as predictors of conversion, per campaign."""
    return bidding.auc_by_campaign(read_silver(spark, data_dir))
