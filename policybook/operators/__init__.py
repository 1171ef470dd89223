"""Table operators over the curated policy book and claim table."""

from policybook.operators import (
    actuarial, approximate, claims, customers, premium, profitability, quality,
    
)
