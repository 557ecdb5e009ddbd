SELECT q.quote_id, q.venue, c.kind, c.back_win, c.back_lose, c.lay_win, c.lay_lose
FROM odds_quotes q JOIN commission_rates c ON c.venue = q.venue
