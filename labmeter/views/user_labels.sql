-- Each label of each user once.
SELECT DISTINCT u.fqdn, u.name AS username, l.kind, l.id AS label_id, l.name AS label
FROM lab_users u
JOIN memberships m ON m.fqdn = u.fqdn AND m.user_id = u.id
JOIN access_labels l ON l.fqdn = m.fqdn AND l.id = m.label_id
