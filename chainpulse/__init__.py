"""chainpulse: Spark jobs for the on-chain activity of a prize-draw application.

The library turns raw decoded event logs, transactions, ETH transfers and hourly
token prices into the daily reports of an activity dashboard (transactions and
gas fees, ticket money in ETH and USD, paying buyers and their running means),
and ingests the landed files of two outside services: paged query results and a
market-sentiment index feed.

Every job is a DataFrame -> DataFrame function; nothing is collected to the
Spark driver except small counts used to choose a join strategy.
"""

from chainpulse.config import AppConfig, DEFAULT_CONFIG

__all__ = ["AppConfig", "DEFAULT_CONFIG"]
