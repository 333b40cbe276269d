"""MEV analysis: sandwich attack profits, losses, victims and variants."""
