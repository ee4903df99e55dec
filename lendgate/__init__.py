"""Spark jobs for credit pre-approval of a lender's field agents."""

from lendgate.policy import BureauPolicy, EligibilityPolicy, OfferTerms, PricingPolicy
from lendgate.session import build_session
from lendgate.sources.database import Database, DatabaseTable
from lendgate.sources.tables import Tables

__all__ = [
    "BureauPolicy",
    "Database",
    "DatabaseTable",
    "EligibilityPolicy",
    "OfferTerms",
    "PricingPolicy",
    "Tables",
    "build_session",
]
