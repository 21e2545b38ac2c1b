"""Application parameters of the reports.

The role hashes, admin sender, event name and price symbol identify the
application's contracts and its sales on chain. They are parameters, not
code: a different application on the same tables is a different AppConfig.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone


@dataclass(frozen=True)
class AppConfig:
    # Reporting history starts strictly after this UTC instant.
    start: datetime = datetime(2022, 1, 1, tzinfo=timezone.utc)
    # Admin role hashes: the operator role marks sales contracts; the operator
    # and settler roles together mark every activity contract.
    operator_role: str = "0x8881ab586a22c1149a46f0a3a9f6f10f290c44402dceeba236917438031939c2"
    settler_role: str = "0x0834c7c33d45b3eb9728a96c0f898d47aac935ed4a22534bc72d51f4da951a3e"
    # The account that grants the roles.
    admin_sender: str = "0x5da1d6df41047fb6f0ebc2f9d6ff15a65a16516e"
    # Event emitted once per entry sold.
    sale_event: str = "EntrySold"
    # Quoted symbol of the payment token, and the name the reports give it.
    price_symbol: str = "WETH"
    payment_symbol: str = "ETH"
    extra: tuple = field(default_factory=tuple)

    @property
    def activity_roles(self) -> tuple[str, ...]:
        return (self.operator_role, self.settler_role)

    @property
    def sales_roles(self) -> tuple[str, ...]:
        return (self.operator_role,)

    @property
    def start_epoch(self) -> int:
        return int(self.start.timestamp())

    def digest(self) -> str:
        """Short stable digest, used to key stored results by configuration."""
        payload = asdict(self)
        payload["start"] = self.start.isoformat()
        text = json.dumps(payload, sort_keys=True, default=str)
        return hashlib.sha256(text.encode()).hexdigest()[:12]


DEFAULT_CONFIG = AppConfig()
