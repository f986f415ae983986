"""Machine learning jobs for cost estimation, recommendations, segmentation and pricing."""

from optionledger.plans.learning.cost_factors import cost_factor_fit
from optionledger.plans.learning.material_cost import learned_material_cost
from optionledger.plans.learning.pricing import option_price_response
from optionledger.plans.learning.recommendations import option_recommendations
from optionledger.plans.learning.segments import vehicle_segments

__all__ = [
    "cost_factor_fit",
    "learned_material_cost",
    "option_price_response",
    "option_recommendations",
    "vehicle_segments",
]
