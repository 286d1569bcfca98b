"""Model training entry points: each trains on the tables, saves the model, and reports evaluation metrics.

They take the same arguments as the batch jobs. Metrics are computed on a holdout set
and written to the store as ``<name>_quality``.
"""

from clipshelf.models.keywords import keyword_classifier
from clipshelf.models.recommendations import shop_recommendations
from clipshelf.models.sales import sales_model
from clipshelf.models.segments import shop_segments
from clipshelf.models.upload_failures import upload_failure_model

__all__ = [
    "keyword_classifier",
    "sales_model",
    "shop_recommendations",
    "shop_segments",
    "upload_failure_model",
]
