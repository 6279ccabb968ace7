"""Model evaluation metrics for held-out vessels, computed from results as pandas DataFrames."""

import numpy as np


def type_accuracy(vessels):
    test_df = vessels[vessels.is_test].dropna(subset="ship_type")
    return (test_df.ship_type == test_df.predicted_type).mean()


def balanced_status_accuracy(df):
    test_df = df[df.is_test].dropna(subset="label")
    return (
        (test_df.label == test_df.predicted_status).groupby(test_df.label).mean().mean()
    )


def step_error_vs_stationary_baseline(df):
    test_df = df[df.is_test]
    error = np.hypot(
        test_df.next_dx - test_df.predicted_dx, test_df.next_dy - test_df.predicted_dy
    )
    return error.mean() / np.hypot(test_df.next_dx, test_df.next_dy).mean()


def arrival_error_vs_median_baseline(df):
    test_df = df[df.is_test]
    train_median = df[~df.is_test].remaining_s.median()
    error = (test_df.remaining_s - test_df.predicted_s).abs()
    return error.mean() / (test_df.remaining_s - train_median).abs().mean()


def cluster_quality(legs):
    """Return the fraction of legs assigned to the nearest centroid and of variance unexplained."""
    features = legs[["mean_speed", "still_share", "straightness"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(legs.cluster_no).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assignments = centroids.index.get_indexer(legs.cluster_no)
    unexplained_ratio = (
        squared_distances[np.arange(len(legs)), assignments].sum()
        / (scaled**2).to_numpy().sum()
    )
    return (squared_distances.argmin(axis=1) == assignments).mean(), unexplained_ratio
