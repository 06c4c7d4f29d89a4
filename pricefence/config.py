"""Rule parameters and report labels.

The defaults are the standard daily rule: third-party, non-crawled,
ordinary shared rentals of the main city, bands of half an IQR beyond the
quartiles, kept only when wider than 300.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class RuleConfig:
    """Scope codes and band parameters of one run."""

    # city code of the peer population; None means every non-NULL city
    city: str | None = "110000"
    house_type: int = 107500000003  # ordinary home
    rent_type: str | None = "200600000002"  # shared room; None means every type
    online_status: str = "202300000001"  # listed and online
    # the platform's own brands, left out of the peer population
    excluded_brands: tuple[str, ...] = ("200301001000", "200302002000")
    # the crawler feed, left out of the peer population
    excluded_sources: tuple[str, ...] = ("200100000001",)
    k: float = 0.5  # fence multiplier of the IQR
    min_width: float = 300.0  # a band must be strictly wider than this
    low_ratio: float = 1.0  # price / lower fence below this is "low"
    severe_ratio: float = 0.8  # and below this is "severe"
    usable_unit_state: int = 2
    url_prefix: str = "http://m.example.com/"
    quartiles: str = "cdf"  # "cdf" (exact, interpolating) or "approx"
    approx_accuracy: int = 10000  # rank error 1/accuracy of the group size
    positive_fences_only: bool = False
    # largest small side, in rows, that is broadcast after its size is counted
    broadcast_rows: int = 2_000_000

    def with_(self, **changes) -> "RuleConfig":
        return replace(self, **changes)


@dataclass(frozen=True)
class ReportLabels:
    """Constant labels written into every report row."""

    city: str = "北京市"  # "Beijing"
    rental_type: str = "合租"  # "shared rental"
    file: str = "北京合租"  # what the report's file name calls the market


@dataclass(frozen=True)
class Market:
    """A city and rental type with its own band parameters and report labels."""

    city: str
    rent_type: str
    labels: ReportLabels
    k: float = 0.5
    min_width: float = 300.0


# Shared and whole flats of Beijing, and shared flats of Shanghai.
MARKETS: tuple[Market, ...] = (
    Market("110000", "200600000002", ReportLabels("北京市", "合租", "北京合租")),
    Market("110000", "200600000001", ReportLabels("北京市", "整租", "北京整租")),
    Market("310000", "200600000002", ReportLabels("上海市", "合租", "上海合租"), 1.0, 600.0),
)


# Chinese column headers of the 25-column low-price report, in report order.
REPORT_HEADERS_ZH: tuple[str, ...] = (
    "城市", "出租类型", "C端链接", "B端房源ID", "商家名称", "品牌名称", "门店ID", "管家",
    "BD联系人", "联系电话", "页面出租面积", "页面价格",
    "策略价格区间-商圈下界", "策略价格区间-商圈上界", "策略价格区间-品牌下界", "策略价格区间-品牌上界",
    "页面价格/商圈下界", "页面价格/商圈上界", "页面价格/品牌下界", "页面价格/品牌上界",
    "所在商圈的在线房源总数", "所属品牌的北京在线房源总数", "平台上架时间", "平台最后修改时间", "pt",
)

# Headers of the two review flags, inserted after the brand count column.
REVIEW_FLAG_HEADERS_ZH: tuple[str, str] = ("是否方案1", "是否方案2")

# Report file name: rows, the market, then the run date yyyyMMdd.
REPORT_FILE_NAME = "价格异常_规则策略命中{rows}套{market}房源_pt{date}.csv"

DEFAULT = RuleConfig()
LABELS = ReportLabels()

__all__ = ["RuleConfig", "ReportLabels", "Market", "MARKETS", "REPORT_HEADERS_ZH", "REVIEW_FLAG_HEADERS_ZH",
           "REPORT_FILE_NAME", "DEFAULT", "LABELS", "field"]
