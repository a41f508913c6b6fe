"""Management reports: KPIs, recurring business questions and initiative prioritization."""

from pyspark.sql import DataFrame

from shoplens.functions.frames import select_for_report, merge_scalar_aggregates
from shoplens.operators import initiatives, kpis, losses, questions
from shoplens.operators.customers import compute_customer_value_kpis
from shoplens.reports.inputs import report
from shoplens.sources.dataset import Dataset
from shoplens.sources.scratch import materialize


@report
def executive_kpis(data: Dataset) -> DataFrame:
    """Compute the executive KPIs and the five health scores derived from them."""
    return select_for_report(kpis.build_health_scorecard(kpis.executive_kpis(data)))


@report
def dashboard_kpis(data: Dataset) -> DataFrame:
    """Compute the acquisition, product, operations and retention KPIs."""
    totals = data.get("customer_totals")
    retention_kpis = compute_customer_value_kpis(
        data.customers, data.shop_orders, data.payments, totals
    )
    page_kpis = (
        kpis.compute_acquisition_kpis(data),
        kpis.compute_product_kpis(data),
        kpis.compute_operations_kpis(data),
    )
    return select_for_report(merge_scalar_aggregates(*page_kpis, retention_kpis))


@report
def profit_waterfall(data: Dataset) -> DataFrame:
    """Build the waterfall from gross revenue to net profit via COGS, discounts and shipping."""
    return select_for_report(kpis.profit_waterfall(data))


@report
def losses_by_cause(data: Dataset) -> DataFrame:
    """Aggregate loss-making dispatched orders by cause: pricing, promotions, shipping or returns."""
    return select_for_report(losses.losses_by_cause(losses.order_contributions(data)))


@report
def loss_days(data: Dataset) -> DataFrame:
    """Return the days with a net loss on dispatched orders, with losses broken down by cause."""
    return select_for_report(losses.loss_days(losses.order_contributions(data)))


@report
def initiative_sizing(data: Dataset) -> DataFrame:
    """Estimate the reach and financial impact of ten improvement initiatives."""
    if "initiative_sizing" in data:
        return data.initiative_sizing
    return initiatives.initiative_sizing(data)


@report
def rice_ranking(data: Dataset) -> DataFrame:
    """Rank the ten initiatives by RICE score (reach * impact * confidence / effort)."""
    return initiatives.rice_ranking(materialize(initiative_sizing.on(data)))


@report
def order_questions(data: Dataset) -> DataFrame:
    """Answer the five recurring business questions on orders, buyers and payments."""
    orders, items = data.shop_orders, data.order_items
    return questions.build_answer_summary(
        {
            "median_order_gap": questions.median_order_gap(orders),
            "top_age_group": questions.top_age_group(data.customers, orders),
            "top_revenue_region": questions.top_revenue_region(
                orders, items, data.postal_areas
            ),
            "top_cancelled_payment_method": questions.top_cancelled_payment_method(
                orders
            ),
            "top_installment_plan": questions.top_installment_plan(data.payments),
        }
    )


@report
def catalogue_questions(data: Dataset) -> DataFrame:
    """Answer the five recurring business questions on margins, returns, promotions and traffic."""
    returns = data.order_returns
    items = data.order_items
    products = data.products
    return questions.build_answer_summary(
        {
            "top_margin_segment": questions.top_margin_segment(products),
            "top_return_reason": questions.top_return_reason(returns, products),
            "lowest_bounce_source": questions.lowest_bounce_source(data.web_traffic),
            "promo_line_share": questions.promo_line_share(items),
            "top_return_rate_size": questions.top_return_rate_size(
                returns, items, products
            ),
        }
    )
