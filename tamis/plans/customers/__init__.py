"""Mobile-money customer analytics: PCA, segmentation and shareable extracts."""

from tamis.plans.customers.extracts import customer_pseudonymise, customer_seeded_sample
from tamis.plans.customers.labels import segment_label_forest
from tamis.plans.customers.segments import (
    customer_segmentation,
    segment_count_selection,
    segment_label_agreement,
    segment_portraits,
    segment_stability,
)
from tamis.plans.customers.structure import (
    customer_density_clusters,
    customer_gaussian_mixture,
    customer_neighbour_map,
    customer_ward_hierarchy,
    ward_label_agreement,
)
from tamis.plans.customers.usage import customer_pca_axes, customer_pca_scores

__all__ = [
    "customer_density_clusters",
    "customer_gaussian_mixture",
    "customer_neighbour_map",
    "customer_pca_axes",
    "customer_pca_scores",
    "customer_pseudonymise",
    "customer_seeded_sample",
    "customer_segmentation",
    "customer_ward_hierarchy",
    "segment_count_selection",
    "segment_label_agreement",
    "segment_label_forest",
    "segment_portraits",
    "segment_stability",
    "ward_label_agreement",
]
