"""Forecasting, scoring and estimation models."""

from tillboard.models.cancellations import cancel_risk_model
from tillboard.models.clusters import style_demand_clusters
from tillboard.models.demand import (
    demand_forecast,
    intermittent_demand_rate,
    replenishment_plan,
)
from tillboard.models.departments import department_fill_in
from tillboard.models.lost_sales import lost_sales_estimate
from tillboard.models.prices import like_for_like_price_index, price_elasticity
from tillboard.models.recommendations import basket_recommendations
from tillboard.models.stockouts import stockout_losses

__all__ = [
    "basket_recommendations",
    "cancel_risk_model",
    "demand_forecast",
    "department_fill_in",
    "intermittent_demand_rate",
    "like_for_like_price_index",
    "lost_sales_estimate",
    "price_elasticity",
    "replenishment_plan",
    "stockout_losses",
    "style_demand_clusters",
]
