"""Web analytics: sessions, conversion funnels, order attribution and product navigation."""
