"""Stock, cost and sales reports for business operations during the cutover and for post-migration validation."""
