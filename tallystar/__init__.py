"""Exact distinct counts over star schemas, served from a pre-aggregate wherever possible."""

from tallystar.jobs.rebuild import rebuild
from tallystar.operators.calendar import Calendar, DateRange
from tallystar.operators.product_sets import SetDefinition
from tallystar.plans.answer import answer
from tallystar.plans.build import Build
from tallystar.plans.measures import Formula, IsHit, StoreDays, Total
from tallystar.plans.report import Between, Report
from tallystar.plans.star import Star
from tallystar.sources.folder import Source
from tallystar.sources.warehouse import Warehouse

__all__ = [
    "Between",
    "Build",
    "Calendar",
    "DateRange",
    "Formula",
    "IsHit",
    "Report",
    "SetDefinition",
    "Source",
    "Star",
    "StoreDays",
    "Total",
    "Warehouse",
    "answer",
    "rebuild",
]
