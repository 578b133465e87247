from lendmill.cli import main

main()
