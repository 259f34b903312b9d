"""Brute-force reference implementations used to verify the library's optimized algorithms."""

import html
import io
import re
import zipfile
from datetime import datetime, timedelta

import numpy as np

RFM_COLUMNS = ["recency", "frequency", "monetary"]


def build_feature_matrix(customers, features=RFM_COLUMNS):
    columns = [
        (
            np.log1p(customers[name])
            if name in ("frequency", "monetary")
            else customers[name]
        )
        for name in features
    ]
    return np.column_stack(columns).astype(float)


def standardize(features, reference=None):
    reference = features if reference is None else reference
    return (features - reference.mean(axis=0)) / np.where(
        np.ptp(reference, axis=0) > 0, reference.std(axis=0), np.inf
    )


def pairwise_distances(points, other_points):
    return np.linalg.norm(points[:, None] - other_points, axis=2)


def silhouette_scores(points, labels):
    """Compute each point's silhouette score from all pairwise distances."""
    cluster_masks = {label: labels == label for label in np.unique(labels)}
    scores = []
    for point, point_label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1)
        n_peers = cluster_masks[point_label].sum() - 1
        a = distances[cluster_masks[point_label]].sum() / max(n_peers, 1)
        b = min(
            distances[mask].mean()
            for label, mask in cluster_masks.items()
            if label != point_label
        )
        scores.append((b - a) / max(a, b) if n_peers and max(a, b) else 0.0)
    return np.array(scores)


def kmeans_inertia(points, k, n_init=10):
    """Return the lowest inertia reached by Lloyd's algorithm over ``n_init`` k-means++ initializations."""
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        for _ in range(60):
            labels = pairwise_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        best_inertia = min(
            best_inertia, (pairwise_distances(points, centroids).min(axis=1) ** 2).sum()
        )
    return best_inertia


def auc(labels, scores):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels, scores = np.asarray(labels), np.asarray(scores, dtype=float)
    negative_scores = scores[labels == 0]
    return np.mean(
        [
            (np.sign(score - negative_scores).mean() + 1) / 2
            for score in scores[labels == 1]
        ]
    )


def fit_balanced_logistic(features, labels):
    """Fit class-balanced, L2-regularized logistic regression by Newton's method; return (intercept, coefficients)."""
    design = np.column_stack([np.ones(len(features)), features])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    coefs = np.zeros(design.shape[1])
    for _ in range(60):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (weights * (probs - labels)) + penalty @ coefs
        coefs -= np.linalg.solve(
            (design.T * (weights * probs * (1 - probs))) @ design + penalty, gradient
        )
    return coefs[0], coefs[1:]


def parse_workbook_lines(content):
    """Yield the sheet name, row number and eight cell values for each data row.

    Parsing uses regular expressions, so only workbooks with simple XML markup are supported.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("sharedStrings.xml", ""), re.DOTALL
    )
    targets = dict(
        re.findall(r'Id="(\w+)"[^>]*Target="([^"]+)"', parts["_rels/workbook.xml.rels"])
    )
    sheet_rel_ids = dict(
        re.findall(r'<sheet name="([^"]+)"[^>]*r:id="(\w+)"', parts["workbook.xml"])
    )

    def parse_cell(attributes, body):
        value = html.unescape(re.sub(r"<[^>]*>", "", body))
        if 't="s"' in attributes:
            return parse_cell('t="inlineStr"', shared_strings[int(value)])
        if 's="1"' in attributes:
            return str(
                datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86400))
            )
        return (
            value
            if "inlineStr" in attributes
            else repr(float(value)).removesuffix(".0")
        )

    sheet_pairs = [
        ["Year 2009-2010", "Year 2010-2011"],
        ["2009-2010", "2010-2011"],
        list(sheet_rel_ids)[:2],
    ]
    header_patterns = "Invoice StockCode Description Quantity InvoiceDate (Unit)?Price Customer.?ID Country".split()
    for name in next(
        (pair for pair in sheet_pairs if len(sheet_rel_ids.keys() & pair) == 2), []
    ):
        matches = re.findall(
            r'<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>',
            parts[targets[sheet_rel_ids[name]]],
            re.DOTALL,
        )
        cells = {
            (int(row), col): parse_cell(attributes, body)
            for col, row, attributes, body in matches
        }
        headers = {
            col: value.strip() for (row, col), value in cells.items() if row == 1
        }
        columns = [
            next((col for col in headers if re.fullmatch(pattern, headers[col])), None)
            for pattern in header_patterns
        ]
        for row in sorted({row for row, col in cells if row > 1 and col in columns}):
            yield html.unescape(name), row, *[cells.get((row, col)) for col in columns]
