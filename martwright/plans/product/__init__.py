"""Product analytics on the app's event log: activity, retention, funnels, growth and in-app behaviour."""
