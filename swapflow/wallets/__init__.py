"""Wallet analytics: positions, profit, trading behaviour and coordinated activity."""
