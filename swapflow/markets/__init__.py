"""Price, volume and liquidity analytics for tokens and pools."""
