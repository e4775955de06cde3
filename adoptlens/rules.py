"""Codes, labels and parameters shared by every operator.

Input codes keep the values the source systems use; output labels are
English.  Everything that is a business decision lives here so that a caller
can change it in one place and the operators stay pure functions.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Movement kind that marks a sale (other kinds: D return, B bonus goods,
    # T transfer).  Compared after trimming and upper-casing.
    sale_kind: str = "V"
    # Order layout that marks the digital ordering channel.
    channel_layout: str = "PEDIDOWEB"
    # Length of the sales fact window, in calendar years back from the
    # latest movement.
    window_years: int = 2
    # Month in which a fiscal cycle starts (July-June cycles).
    cycle_start_month: int = 7
    # House account credited when a customer has no seller link.
    house_seller_id: int = 3000
    # Serving branch for a platform state: MG is served by branch 1, GO by 2.
    state_branches: tuple[tuple[str, int], ...] = (("MG", 1), ("GO", 2))
    # Branch labels, in code order.
    branch_labels: tuple[tuple[int, str], ...] = ((1, "Head office"), (2, "Branch"))
    no_branch: str = "No linked branch"
    unknown_branch: str = "Unknown branch"
    no_purchase: str = "No purchase"
    no_channel_purchase: str = "No channel purchase"
    # Customer and seller status labels for blocked = 1 / 0 / anything else.
    blocked_label: str = "Blocked"
    active_label: str = "Active"
    not_informed: str = "Not informed"
    no_group: str = "No group"
    no_supervisor: str = "No supervisor"
    no_layout: str = "No layout"
    channel_label: str = "Digital"
    other_channel_label: str = "Other"
    current_period: str = "Current"
    prior_period: str = "Prior"
    # Yes-value of the platform export's flag columns, compared ignoring case.
    platform_yes: str = "sim"
    # Funnel states in rule order.
    state_not_registered: str = "Not registered"
    state_not_integrated: str = "Not integrated"
    state_no_purchase: str = "Integrated, no purchase"
    state_buying: str = "Integrated, buying"
    # Recommended action and priority per state, and the override for
    # blocked customers.
    action_not_registered: tuple[str, str] = ("Assess registration", "Medium")
    action_not_integrated: tuple[str, str] = ("Request integration", "High")
    action_no_purchase: tuple[str, str] = ("Activate channel", "High")
    action_buying: tuple[str, str] = ("Monitor", "Monitoring")
    action_blocked: tuple[str, str] = ("Validate account and credit", "Validation")
    # Sort rank of each priority in the action plan.
    priority_ranks: tuple[tuple[str, int], ...] = (
        ("High", 1), ("Medium", 2), ("Validation", 3), ("Monitoring", 4))
    # Purchase status and follow-up.
    status_active: tuple[str, str] = ("Active", "Maintain")
    status_lapsed: tuple[str, str] = ("Lapsed", "Reactivate")
    status_never: tuple[str, str] = ("Never", "Prospect")
    # Relative standard deviation of the approximate distinct counter.
    approx_rsd: float = 0.005

    def __post_init__(self):
        if not 1 <= self.cycle_start_month <= 12:
            raise ValueError("cycle_start_month must be 1 to 12")
        if self.window_years < 1:
            raise ValueError("window_years must be at least 1")
        if not 0 < self.approx_rsd < 1:
            raise ValueError("approx_rsd must be between 0 and 1")

    @property
    def funnel_states(self) -> tuple[str, ...]:
        return (self.state_not_registered, self.state_not_integrated,
                self.state_no_purchase, self.state_buying)


DEFAULT_RULES = Rules()
